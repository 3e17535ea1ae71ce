SELECT * FROM (
  SELECT contact_email, company, 'drafted' AS activity, created_at AS "at", intent AS detail FROM email_drafts
  UNION ALL
  SELECT contact_email, company, 'sent', sent_at, CAST(draft_id AS VARCHAR) FROM (SELECT DISTINCT * FROM send_log) WHERE delivery_status = 'delivered'
  UNION ALL
  SELECT contact_email, company, 'replied', timestamp, reply_type FROM (SELECT DISTINCT * FROM replies_log)
) WHERE "at" IS NOT NULL
