SELECT id, coalesce(intent, 'networking') AS intent FROM email_drafts
