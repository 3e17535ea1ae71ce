SELECT 'company_research' AS table_name, 4 AS column_count, (SELECT count(*) FROM company_research) AS row_count
UNION ALL
SELECT 'processed_companies' AS table_name, 19 AS column_count, (SELECT count(*) FROM processed_companies) AS row_count
UNION ALL
SELECT 'company_contacts' AS table_name, 7 AS column_count, (SELECT count(*) FROM company_contacts) AS row_count
UNION ALL
SELECT 'contact_profiles' AS table_name, 6 AS column_count, (SELECT count(*) FROM contact_profiles) AS row_count
UNION ALL
SELECT 'email_drafts' AS table_name, 12 AS column_count, (SELECT count(*) FROM email_drafts) AS row_count
UNION ALL
SELECT 'replies_log' AS table_name, 5 AS column_count, (SELECT count(*) FROM replies_log) AS row_count
UNION ALL
SELECT 'send_log' AS table_name, 5 AS column_count, (SELECT count(*) FROM send_log) AS row_count
UNION ALL
SELECT 'api_errors_log', 5, 0
