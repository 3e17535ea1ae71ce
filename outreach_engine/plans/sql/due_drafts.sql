SELECT id, contact_email, send_date FROM email_drafts WHERE status = 'approved' AND (send_date IS NULL OR send_date <= TIMESTAMP '2024-06-20 12:00:00')
