SELECT id, company, contact_email, send_date, created_at FROM email_drafts d
WHERE status = 'approved'
  AND coalesce(send_date, created_at) < TIMESTAMP '2024-06-20 12:00:00' - INTERVAL 2 DAY
  AND NOT EXISTS (SELECT 1 FROM send_log s WHERE s.draft_id = d.id AND s.delivery_status = 'delivered')
