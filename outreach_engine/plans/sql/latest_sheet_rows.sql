WITH kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY _row DESC) AS rn FROM company_sheet) WHERE rn = 1) SELECT * FROM kept
