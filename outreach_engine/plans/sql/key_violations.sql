SELECT 'processed_companies' AS table_name, CAST(company AS VARCHAR) AS key_value, count(*) AS n FROM processed_companies GROUP BY company HAVING company IS NULL OR count(*) > 1
UNION ALL
SELECT 'company_research' AS table_name, CAST(company AS VARCHAR) AS key_value, count(*) AS n FROM company_research GROUP BY company HAVING company IS NULL OR count(*) > 1
UNION ALL
SELECT 'company_contacts' AS table_name, CAST(contact_email AS VARCHAR) AS key_value, count(*) AS n FROM company_contacts GROUP BY contact_email HAVING contact_email IS NULL OR count(*) > 1
UNION ALL
SELECT 'contact_profiles' AS table_name, CAST(contact_email AS VARCHAR) AS key_value, count(*) AS n FROM contact_profiles GROUP BY contact_email HAVING contact_email IS NULL OR count(*) > 1
UNION ALL
SELECT 'email_drafts' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM email_drafts GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'company_sheet' AS table_name, CAST(company AS VARCHAR) AS key_value, count(*) AS n FROM company_sheet GROUP BY company HAVING company IS NULL OR count(*) > 1
UNION ALL
SELECT 'research_sheet' AS table_name, CAST(company AS VARCHAR) AS key_value, count(*) AS n FROM research_sheet GROUP BY company HAVING company IS NULL OR count(*) > 1
