WITH s AS (SELECT contact_email, sent_at, max(draft_id) AS draft_id
           FROM (SELECT DISTINCT contact_email, draft_id, sent_at FROM send_log WHERE delivery_status = 'delivered')
           GROUP BY contact_email, sent_at),
t AS (SELECT s.draft_id, date_diff('microsecond', s.sent_at, r.timestamp) / 3600000000.0 AS hours
      FROM (SELECT DISTINCT * FROM replies_log) r
      ASOF JOIN s ON r.contact_email = s.contact_email AND r.timestamp >= s.sent_at
      WHERE lower(regexp_replace(r.reply_type, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('positive', 'neutral', 'decline'))
SELECT coalesce(d.intent, 'networking') AS intent, count(*) AS answers, avg(t.hours) AS avg_hours,
       max(t.hours) AS max_hours
FROM t JOIN email_drafts d ON d.id = t.draft_id GROUP BY 1
