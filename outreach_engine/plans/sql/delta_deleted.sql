SELECT company FROM processed_companies s WHERE NOT EXISTS (SELECT 1 FROM company_sheet k WHERE k.company = s.company)
