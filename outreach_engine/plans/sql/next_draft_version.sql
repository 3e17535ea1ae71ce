SELECT cc.contact_email,
  CAST(coalesce((SELECT max(draft_version) FROM email_drafts d WHERE d.contact_email = cc.contact_email), 0) + 1 AS INTEGER) AS next_version
FROM company_contacts cc
