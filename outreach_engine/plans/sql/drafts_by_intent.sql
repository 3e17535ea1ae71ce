SELECT id, contact_email, draft_version, coalesce(intent, 'networking') AS intent, status FROM email_drafts WHERE coalesce(intent, 'networking') = 'networking'
