SELECT id, company, contact_email, draft_version, status, created_at FROM email_drafts WHERE status IN ('pending_review', 'approved')
