WITH kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY _row DESC) AS rn FROM company_sheet) WHERE rn = 1),
valid AS (SELECT * FROM kept WHERE company IS NOT NULL AND regexp_replace(company, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '' AND (company_processed IS NULL OR lower(regexp_replace(company_processed, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1','false','f','no','n','0','')) AND (email_generated IS NULL OR lower(regexp_replace(email_generated, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1','false','f','no','n','0',''))),
c AS (SELECT v.company, v._row, list_filter([
      CASE WHEN v.summary IS DISTINCT FROM s.summary THEN 'summary' END,
      CASE WHEN v.product IS DISTINCT FROM s.product THEN 'product' END,
      CASE WHEN v.tags IS DISTINCT FROM s.tags THEN 'tags' END,
      CASE WHEN v.investors IS DISTINCT FROM s.investors THEN 'investors' END,
      CASE WHEN v.ideal_roles IS DISTINCT FROM s.ideal_roles THEN 'ideal_roles' END,
      CASE WHEN v.recent_news IS DISTINCT FROM s.recent_news THEN 'recent_news' END,
      CASE WHEN v.tone_advice IS DISTINCT FROM s.tone_advice THEN 'tone_advice' END,
      CASE WHEN v.alignment_reason IS DISTINCT FROM s.alignment_reason THEN 'alignment_reason' END,
      CASE WHEN v.suggested_opener IS DISTINCT FROM s.suggested_opener THEN 'suggested_opener' END,
      CASE WHEN v.funding_stage IS DISTINCT FROM s.funding_stage THEN 'funding_stage' END,
      CASE WHEN v.technologies_used IS DISTINCT FROM s.technologies_used THEN 'technologies_used' END,
      CASE WHEN v.website_url IS DISTINCT FROM s.website_url THEN 'website_url' END,
      CASE WHEN v.industry IS DISTINCT FROM s.industry THEN 'industry' END,
      CASE WHEN v.linkedin_company_url IS DISTINCT FROM s.linkedin_company_url THEN 'linkedin_company_url' END,
      CASE WHEN v.linkedin_search_links IS DISTINCT FROM s.linkedin_search_links THEN 'linkedin_search_links' END,
      CASE WHEN (CASE WHEN v.company_processed IS NULL THEN false WHEN lower(regexp_replace(v.company_processed, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1') THEN true ELSE false END) IS DISTINCT FROM s.company_processed THEN 'company_processed' END,
      CASE WHEN (CASE WHEN v.email_generated IS NULL THEN false WHEN lower(regexp_replace(v.email_generated, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true','t','yes','y','1') THEN true ELSE false END) IS DISTINCT FROM s.email_generated THEN 'email_generated' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM valid v JOIN processed_companies s ON s.company = v.company)
SELECT company, _row, changed_columns FROM c WHERE len(changed_columns) > 0
