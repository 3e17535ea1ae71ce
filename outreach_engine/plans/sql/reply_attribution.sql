SELECT r.contact_email, r.company, r.reply_type, r.reply_text, r.timestamp, s.draft_id FROM (SELECT DISTINCT * FROM replies_log) r
ASOF LEFT JOIN (SELECT contact_email, sent_at, max(draft_id) AS draft_id
                FROM (SELECT DISTINCT contact_email, draft_id, sent_at FROM send_log WHERE delivery_status = 'delivered')
                GROUP BY contact_email, sent_at) s
ON r.contact_email = s.contact_email AND r.timestamp >= s.sent_at
