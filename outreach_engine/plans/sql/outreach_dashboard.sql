WITH c AS (SELECT DISTINCT contact_email FROM send_log WHERE delivery_status = 'delivered' AND contact_email IS NOT NULL),
r AS (SELECT DISTINCT contact_email FROM replies_log WHERE lower(regexp_replace(reply_type, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('positive','neutral','decline')),
rr AS (SELECT count(*) AS contacted, count(r.contact_email) AS replied FROM c LEFT JOIN r ON c.contact_email = r.contact_email),
cov AS (SELECT count(*) FILTER (WHERE company_processed) AS enriched, count(*) AS total,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE company_processed) AS DOUBLE) / count(*) END AS ratio
FROM processed_companies),
wk AS (SELECT TIMESTAMP '2024-06-17 00:00:00' AS week_start, count(*) AS sends
FROM (SELECT DISTINCT draft_id, sent_at FROM send_log WHERE delivery_status = 'delivered'
      AND sent_at BETWEEN TIMESTAMP '2024-06-17 00:00:00' AND TIMESTAMP '2024-06-20 12:00:00'))
SELECT cov.enriched, cov.total AS total_companies, cov.ratio AS coverage, wk.sends AS sent_this_week,
  rr.contacted, rr.replied, CASE WHEN rr.contacted = 0 THEN NULL ELSE CAST(rr.replied AS DOUBLE) / rr.contacted END AS response_rate
FROM cov, wk, rr
