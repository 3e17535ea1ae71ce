SELECT date_trunc('week', sent_at) AS week_start,
  count(*) FILTER (WHERE delivery_status = 'delivered') AS delivered,
  count(*) FILTER (WHERE delivery_status = 'failed') AS failed
FROM (SELECT DISTINCT draft_id, sent_at, delivery_status FROM send_log
      WHERE sent_at IS NOT NULL AND delivery_status IN ('delivered', 'failed'))
GROUP BY 1
