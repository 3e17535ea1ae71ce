WITH d AS (SELECT contact_email, sent_at, draft_id FROM send_log
           WHERE delivery_status = 'delivered' AND contact_email IS NOT NULL AND sent_at IS NOT NULL),
last AS (SELECT contact_email, max(sent_at) AS last_sent_at, arg_max(draft_id, (sent_at, draft_id)) AS last_draft_id
         FROM d GROUP BY contact_email),
a AS (SELECT contact_email, max(timestamp) AS answered FROM replies_log
      WHERE lower(regexp_replace(reply_type, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('positive', 'neutral', 'decline') GROUP BY contact_email),
dr AS (SELECT contact_email, max(created_at) AS drafted FROM email_drafts GROUP BY contact_email)
SELECT last.contact_email, last.last_sent_at, last.last_draft_id FROM last
LEFT JOIN a ON a.contact_email = last.contact_email
LEFT JOIN dr ON dr.contact_email = last.contact_email
WHERE last.last_sent_at <= TIMESTAMP '2024-06-20 12:00:00' - INTERVAL 7 DAY
  AND (a.answered IS NULL OR a.answered < last.last_sent_at)
  AND (dr.drafted IS NULL OR dr.drafted <= last.last_sent_at)
