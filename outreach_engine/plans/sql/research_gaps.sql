SELECT company, reason FROM (
  SELECT pc.company,
    CASE WHEN NOT EXISTS (SELECT 1 FROM company_research r WHERE r.company = pc.company) THEN 'no_research_row'
         WHEN (SELECT min(coalesce(regexp_replace(r.company_info, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')) FROM company_research r
               WHERE r.company = pc.company) = '' THEN 'blank_company_info' END AS reason
  FROM processed_companies pc WHERE pc.company_processed = true)
WHERE reason IS NOT NULL
