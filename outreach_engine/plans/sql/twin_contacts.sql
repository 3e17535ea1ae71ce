WITH c AS (SELECT DISTINCT contact_email, lower(regexp_replace(contact_email, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS address FROM company_contacts),
g AS (SELECT address FROM c WHERE address <> '' GROUP BY address HAVING count(*) > 1),
t AS (SELECT c.* FROM c JOIN g USING (address))
SELECT address, list_sort(list(contact_email)) AS emails,
  (SELECT count(*) FROM email_drafts d JOIN t u ON d.contact_email = u.contact_email WHERE u.address = t.address) AS drafts,
  (SELECT count(DISTINCT s.draft_id) FROM send_log s JOIN t u ON s.contact_email = u.contact_email
   WHERE u.address = t.address AND s.delivery_status = 'delivered') AS delivered
FROM t GROUP BY address
