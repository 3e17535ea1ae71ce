SELECT c.company, EXISTS (SELECT 1 FROM email_drafts d WHERE d.company = c.company) AS email_generated FROM processed_companies c
