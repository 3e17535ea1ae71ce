SELECT company, CAST(slot AS INTEGER) AS slot,
  CASE slot WHEN 1 THEN 'What does the company ' || company || ' do?'
            WHEN 2 THEN 'Any recent news about ' || company || '?'
            WHEN 3 THEN 'Who are the investors in ' || company || '?'
            WHEN 4 THEN 'What technology stack does ' || company || ' use?'
            WHEN 5 THEN 'Which roles at ' || company || ' are best for outreach?'
            ELSE 'What industry is ' || company || ' in? Does it have a website?' END AS question
FROM processed_companies, (SELECT unnest([1, 2, 3, 4, 5, 6]) AS slot) s
WHERE company_processed = false
