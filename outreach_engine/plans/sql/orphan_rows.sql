SELECT 'company_contacts.company' AS relationship, CAST(company AS VARCHAR) AS child_key, count(*) AS n FROM company_contacts c WHERE company IS NOT NULL AND NOT EXISTS (SELECT 1 FROM processed_companies p WHERE p.company = c.company) GROUP BY company
UNION ALL
SELECT 'contact_profiles.contact_email' AS relationship, CAST(contact_email AS VARCHAR) AS child_key, count(*) AS n FROM contact_profiles c WHERE contact_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_contacts p WHERE p.contact_email = c.contact_email) GROUP BY contact_email
UNION ALL
SELECT 'email_drafts.contact_email' AS relationship, CAST(contact_email AS VARCHAR) AS child_key, count(*) AS n FROM email_drafts c WHERE contact_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_contacts p WHERE p.contact_email = c.contact_email) GROUP BY contact_email
UNION ALL
SELECT 'replies_log.contact_email' AS relationship, CAST(contact_email AS VARCHAR) AS child_key, count(*) AS n FROM replies_log c WHERE contact_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_contacts p WHERE p.contact_email = c.contact_email) GROUP BY contact_email
UNION ALL
SELECT 'email_drafts.company' AS relationship, CAST(company AS VARCHAR) AS child_key, count(*) AS n FROM email_drafts c WHERE company IS NOT NULL AND NOT EXISTS (SELECT 1 FROM processed_companies p WHERE p.company = c.company) GROUP BY company
UNION ALL
SELECT 'send_log.draft_id' AS relationship, CAST(draft_id AS VARCHAR) AS child_key, count(*) AS n FROM send_log c WHERE draft_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM email_drafts p WHERE p.id = c.draft_id) GROUP BY draft_id
UNION ALL
SELECT 'review_decisions.draft_id' AS relationship, CAST(draft_id AS VARCHAR) AS child_key, count(*) AS n FROM review_decisions c WHERE draft_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM email_drafts p WHERE p.id = c.draft_id) GROUP BY draft_id
