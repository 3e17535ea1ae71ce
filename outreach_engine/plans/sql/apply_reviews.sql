WITH r AS (SELECT draft_id,
    arg_max(new_content, decision_id) FILTER (WHERE new_content IS NOT NULL) AS c,
    arg_max(approve, decision_id) FILTER (WHERE approve IS NOT NULL) AS a,
    arg_max(send_date, decision_id) FILTER (WHERE send_date IS NOT NULL) AS sd
  FROM review_decisions GROUP BY draft_id)
SELECT d.id,
  CASE WHEN d.status = 'sent' THEN d.draft_content ELSE coalesce(r.c, d.draft_content) END AS draft_content,
  CASE WHEN d.status = 'sent' THEN d.status WHEN r.a THEN 'approved' WHEN NOT r.a THEN 'pending_review' ELSE d.status END AS status,
  CASE WHEN d.status = 'sent' THEN d.send_date ELSE coalesce(r.sd, d.send_date) END AS send_date
FROM email_drafts d LEFT JOIN r ON r.draft_id = d.id
