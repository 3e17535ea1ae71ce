WITH used AS (SELECT coalesce(intent, 'networking') AS intent, count(*) AS n FROM email_drafts GROUP BY 1),
known AS (SELECT DISTINCT intent FROM intent_catalog)
SELECT coalesce(u.intent, k.intent) AS intent, k.intent IS NOT NULL AS in_catalog, coalesce(u.n, 0) AS drafts
FROM used u FULL OUTER JOIN known k ON u.intent = k.intent
