WITH p AS (SELECT '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$' AS outer_space),
c AS (SELECT DISTINCT ON (contact_email) *, lower(regexp_replace(contact_email, outer_space, '', 'g')) AS address FROM company_contacts, p),
t AS (SELECT *, coalesce(address, '') <> '' AND count(*) OVER (PARTITION BY address) > 1 AS twin FROM c)
SELECT company, contact_name, contact_email, contact_linkedin_url, title, note, added_at FROM t WHERE NOT twin
UNION ALL
SELECT first(company ORDER BY added_at DESC NULLS LAST, contact_email) FILTER (WHERE regexp_replace(company, outer_space, '', 'g') <> ''),
  first(contact_name ORDER BY added_at DESC NULLS LAST, contact_email) FILTER (WHERE regexp_replace(contact_name, outer_space, '', 'g') <> ''),
  address,
  first(contact_linkedin_url ORDER BY added_at DESC NULLS LAST, contact_email) FILTER (WHERE regexp_replace(contact_linkedin_url, outer_space, '', 'g') <> ''),
  first(title ORDER BY added_at DESC NULLS LAST, contact_email) FILTER (WHERE regexp_replace(title, outer_space, '', 'g') <> ''),
  first(note ORDER BY added_at DESC NULLS LAST, contact_email) FILTER (WHERE regexp_replace(note, outer_space, '', 'g') <> ''),
  min(added_at)
FROM t WHERE twin GROUP BY address
