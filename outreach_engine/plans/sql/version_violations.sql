SELECT contact_email, draft_version, count(*) AS n FROM email_drafts WHERE contact_email IS NOT NULL AND draft_version IS NOT NULL GROUP BY contact_email, draft_version HAVING count(*) > 1
