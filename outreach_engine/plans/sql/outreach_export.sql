WITH d AS (SELECT contact_email, count(*) AS n, max(created_at) AS last FROM email_drafts GROUP BY 1),
s AS (SELECT contact_email, count(*) AS n, max(sent_at) AS last FROM (SELECT DISTINCT contact_email, draft_id, sent_at FROM send_log WHERE delivery_status = 'delivered') GROUP BY 1),
r AS (SELECT contact_email, count(*) AS n, max(timestamp) AS last FROM (SELECT DISTINCT * FROM replies_log) GROUP BY 1)
SELECT pc.company, pc.industry, pc.company_processed, cc.contact_email, cc.contact_name, cc.title,
  EXISTS (SELECT 1 FROM contact_profiles p WHERE p.contact_email = cc.contact_email) AS has_profile,
  coalesce(d.n, 0) AS drafts, coalesce(s.n, 0) AS delivered, coalesce(r.n, 0) AS replies,
  greatest(d.last, s.last, r.last) AS last_activity
FROM company_contacts cc JOIN processed_companies pc ON cc.company = pc.company
LEFT JOIN d ON d.contact_email = cc.contact_email LEFT JOIN s ON s.contact_email = cc.contact_email
LEFT JOIN r ON r.contact_email = cc.contact_email
UNION ALL
SELECT pc.company, pc.industry, pc.company_processed, NULL, NULL, NULL, false, 0, 0, 0, NULL
FROM processed_companies pc WHERE NOT EXISTS (SELECT 1 FROM company_contacts cc WHERE cc.company = pc.company)
