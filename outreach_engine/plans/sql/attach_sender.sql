SELECT cc.contact_email, 'Ilvo Renhardt' AS sender_name, 'Data Engineer' AS sender_title,
  'https://code.example/ilvo' AS github_url, 'Builds streaming tools' AS github_blurb,
  'https://social.example/in/ilvo' AS linkedin_url, 'Eight years of data work' AS resume_blurb,
  'Python, Spark, Postgres' AS my_stack
FROM company_contacts cc WHERE cc.company IN (SELECT company FROM processed_companies)
