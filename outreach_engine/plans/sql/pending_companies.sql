SELECT company FROM processed_companies WHERE company_processed = false
