SELECT contact_email, company, contact_name FROM company_contacts cc
WHERE company IN (SELECT company FROM processed_companies WHERE company_processed = true)
  AND NOT EXISTS (SELECT 1 FROM email_drafts d WHERE d.contact_email = cc.contact_email)
