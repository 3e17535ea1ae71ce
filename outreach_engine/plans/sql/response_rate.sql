WITH c AS (SELECT DISTINCT contact_email FROM send_log WHERE delivery_status = 'delivered' AND contact_email IS NOT NULL),
r AS (SELECT DISTINCT contact_email FROM replies_log WHERE lower(regexp_replace(reply_type, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('positive','neutral','decline')),
rr AS (SELECT count(*) AS contacted, count(r.contact_email) AS replied FROM c LEFT JOIN r ON c.contact_email = r.contact_email) SELECT contacted, replied, CASE WHEN contacted = 0 THEN NULL ELSE CAST(replied AS DOUBLE) / contacted END AS rate FROM rr
