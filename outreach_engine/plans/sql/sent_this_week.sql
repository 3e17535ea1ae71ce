SELECT TIMESTAMP '2024-06-17 00:00:00' AS week_start, count(*) AS sends
FROM (SELECT DISTINCT draft_id, sent_at FROM send_log WHERE delivery_status = 'delivered'
      AND sent_at BETWEEN TIMESTAMP '2024-06-17 00:00:00' AND TIMESTAMP '2024-06-20 12:00:00')
