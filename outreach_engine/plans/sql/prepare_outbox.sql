WITH r AS (SELECT draft_id,
    arg_max(new_content, decision_id) FILTER (WHERE new_content IS NOT NULL) AS c,
    arg_max(approve, decision_id) FILTER (WHERE approve IS NOT NULL) AS a,
    arg_max(send_date, decision_id) FILTER (WHERE send_date IS NOT NULL) AS sd
  FROM review_decisions GROUP BY draft_id),
n AS (SELECT d.id, d.company, d.contact_name, d.contact_email, coalesce(r.c, d.draft_content) AS draft_content,
    CASE WHEN r.a THEN 'approved' WHEN NOT r.a THEN 'pending_review' ELSE d.status END AS status,
    coalesce(r.sd, d.send_date) AS send_date
  FROM email_drafts d LEFT JOIN r ON r.draft_id = d.id WHERE d.status IS DISTINCT FROM 'sent')
SELECT id, company, contact_name, contact_email, draft_content, send_date FROM n
WHERE status = 'approved' AND (send_date IS NULL OR send_date <= TIMESTAMP '2024-06-20 12:00:00')
  AND regexp_replace(contact_email, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
  AND NOT EXISTS (SELECT 1 FROM send_log s WHERE s.draft_id = n.id AND s.delivery_status = 'delivered')
