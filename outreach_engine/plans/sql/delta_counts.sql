WITH kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY _row DESC) AS rn FROM company_sheet) WHERE rn = 1), v AS (SELECT *, CASE WHEN company IS NULL THEN 'null_key' WHEN regexp_replace(company, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'blank_key'
  WHEN NOT (company_processed IS NULL OR lower(regexp_replace(company_processed, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1','false','f','no','n','0','')) THEN 'bad_company_processed'
  WHEN NOT (email_generated IS NULL OR lower(regexp_replace(email_generated, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1','false','f','no','n','0','')) THEN 'bad_email_generated' END AS reason, (CASE WHEN company_processed IS NULL THEN false WHEN lower(regexp_replace(company_processed, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1') THEN true ELSE false END) AS cpb, (CASE WHEN email_generated IS NULL THEN false WHEN lower(regexp_replace(email_generated, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1') THEN true ELSE false END) AS egb FROM kept), diff AS (SELECT coalesce(v.company, s.company) AS company, CASE WHEN v._row IS NOT NULL AND v.reason IS NOT NULL THEN 'rejected'
  WHEN v._row IS NOT NULL AND s.company IS NULL THEN 'insert'
  WHEN v._row IS NOT NULL AND (v.summary IS DISTINCT FROM s.summary OR v.product IS DISTINCT FROM s.product OR v.tags IS DISTINCT FROM s.tags OR v.investors IS DISTINCT FROM s.investors OR v.ideal_roles IS DISTINCT FROM s.ideal_roles OR v.recent_news IS DISTINCT FROM s.recent_news OR v.tone_advice IS DISTINCT FROM s.tone_advice OR v.alignment_reason IS DISTINCT FROM s.alignment_reason OR v.suggested_opener IS DISTINCT FROM s.suggested_opener OR v.funding_stage IS DISTINCT FROM s.funding_stage OR v.technologies_used IS DISTINCT FROM s.technologies_used OR v.website_url IS DISTINCT FROM s.website_url OR v.industry IS DISTINCT FROM s.industry OR v.linkedin_company_url IS DISTINCT FROM s.linkedin_company_url OR v.linkedin_search_links IS DISTINCT FROM s.linkedin_search_links OR v.cpb IS DISTINCT FROM s.company_processed OR v.egb IS DISTINCT FROM s.email_generated) THEN 'update'
  WHEN v._row IS NOT NULL THEN 'unchanged' ELSE 'delete' END AS change_type, v._row AS _row FROM v FULL OUTER JOIN processed_companies s ON v.company = s.company),
kinds AS (SELECT unnest(['insert', 'update', 'delete', 'unchanged', 'rejected']) AS change_type)
SELECT k.change_type, CAST(count(d.change_type) AS BIGINT) AS n FROM kinds k LEFT JOIN diff d ON d.change_type = k.change_type GROUP BY k.change_type
