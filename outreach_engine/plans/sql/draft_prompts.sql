WITH cand AS (SELECT * FROM company_contacts cc
WHERE company IN (SELECT company FROM processed_companies WHERE company_processed = true)
  AND NOT EXISTS (SELECT 1 FROM email_drafts d WHERE d.contact_email = cc.contact_email))
SELECT c.contact_email, concat_ws(chr(10), 'Company: ' || c.company, 'Summary: ' || pc.summary, 'Product: ' || pc.product,
  'Tags: ' || pc.tags, 'Contact: ' || c.contact_name, 'Title: ' || c.title, 'Headline: ' || p.linkedin_headline,
  'Bio: ' || p.bio_summary, 'Tone advice: ' || pc.tone_advice, 'Opener: ' || pc.suggested_opener) AS prompt
FROM cand c JOIN processed_companies pc ON c.company = pc.company
LEFT JOIN contact_profiles p ON p.contact_email = c.contact_email
