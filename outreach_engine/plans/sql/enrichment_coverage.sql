SELECT count(*) FILTER (WHERE company_processed) AS enriched, count(*) AS total,
  CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE company_processed) AS DOUBLE) / count(*) END AS ratio
FROM processed_companies
