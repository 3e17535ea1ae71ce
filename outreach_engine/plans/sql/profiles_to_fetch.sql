SELECT contact_email, contact_linkedin_url FROM company_contacts c
WHERE contact_linkedin_url IS NOT NULL AND regexp_replace(contact_linkedin_url, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
  AND NOT EXISTS (SELECT 1 FROM contact_profiles p WHERE p.contact_email = c.contact_email)
