WITH kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY _row DESC) AS rn FROM company_sheet) WHERE rn = 1) SELECT * FROM (SELECT _row, company, CASE WHEN company IS NULL THEN 'null_key' WHEN regexp_replace(company, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'blank_key'
  WHEN NOT (company_processed IS NULL OR lower(regexp_replace(company_processed, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1','false','f','no','n','0','')) THEN 'bad_company_processed'
  WHEN NOT (email_generated IS NULL OR lower(regexp_replace(email_generated, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1','false','f','no','n','0','')) THEN 'bad_email_generated' END AS reject_reason FROM kept) WHERE reject_reason IS NOT NULL
