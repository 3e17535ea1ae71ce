SELECT d.id, CASE WHEN f.draft_id IS NOT NULL THEN 'sent' ELSE d.status END AS status,
  CASE WHEN f.draft_id IS NOT NULL THEN coalesce(d.sent_at, f.first_at) ELSE d.sent_at END AS sent_at
FROM email_drafts d LEFT JOIN (SELECT draft_id, min(sent_at) AS first_at FROM send_log WHERE delivery_status = 'delivered' GROUP BY draft_id) f
  ON f.draft_id = d.id
