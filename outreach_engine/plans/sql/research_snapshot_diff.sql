WITH kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY _row DESC) AS rn FROM research_sheet) WHERE rn = 1),
v AS (SELECT *, company IS NULL OR regexp_replace(company, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' AS bad FROM kept)
SELECT coalesce(v.company, s.company) AS company,
  CASE WHEN v._row IS NOT NULL AND v.bad THEN 'rejected'
       WHEN v._row IS NOT NULL AND s.company IS NULL THEN 'insert'
       WHEN v._row IS NOT NULL AND (v.company_info IS DISTINCT FROM s.company_info OR v.contact_info IS DISTINCT FROM s.contact_info) THEN 'update'
       WHEN v._row IS NOT NULL THEN 'unchanged' ELSE 'delete' END AS change_type,
  v._row AS _row
FROM v FULL OUTER JOIN company_research s ON v.company = s.company
