WITH att AS (SELECT s.draft_id, lower(regexp_replace(r.reply_type, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM (SELECT DISTINCT * FROM replies_log) r
ASOF LEFT JOIN (SELECT contact_email, sent_at, max(draft_id) AS draft_id
                FROM (SELECT DISTINCT contact_email, draft_id, sent_at FROM send_log WHERE delivery_status = 'delivered')
                GROUP BY contact_email, sent_at) s
ON r.contact_email = s.contact_email AND r.timestamp >= s.sent_at),
per AS (SELECT draft_id, bool_or(t IN ('positive','neutral','decline')) AS replied, bool_or(t = 'positive') AS positive
        FROM att WHERE draft_id IS NOT NULL GROUP BY draft_id),
dl AS (SELECT DISTINCT draft_id FROM send_log WHERE delivery_status = 'delivered')
SELECT coalesce(d.intent, 'networking') AS intent, count(*) AS drafts,
  count(*) FILTER (WHERE d.id IN (SELECT draft_id FROM dl)) AS delivered,
  count(*) FILTER (WHERE per.replied) AS replied, count(*) FILTER (WHERE per.positive) AS positive
FROM email_drafts d LEFT JOIN per ON per.draft_id = d.id GROUP BY 1
