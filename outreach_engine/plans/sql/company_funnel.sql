WITH f AS (
  SELECT cc.company,
    EXISTS (SELECT 1 FROM email_drafts d WHERE d.contact_email = cc.contact_email) AS drafted,
    EXISTS (SELECT 1 FROM send_log s WHERE s.contact_email = cc.contact_email AND s.delivery_status = 'delivered') AS reached,
    EXISTS (SELECT 1 FROM replies_log r WHERE r.contact_email = cc.contact_email AND lower(regexp_replace(r.reply_type, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('positive','neutral','decline')) AS answered
  FROM company_contacts cc)
SELECT pc.company, count(f.company) AS contacts, count(*) FILTER (WHERE f.drafted) AS drafted_contacts,
  count(*) FILTER (WHERE f.reached) AS delivered_contacts, count(*) FILTER (WHERE f.answered) AS replied_contacts
FROM processed_companies pc LEFT JOIN f ON f.company = pc.company GROUP BY pc.company
