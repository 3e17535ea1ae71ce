SELECT status, coalesce(intent, 'networking') AS intent, count(*) AS drafts,
  min(created_at) AS oldest_created_at, max(created_at) AS newest_created_at
FROM email_drafts GROUP BY status, coalesce(intent, 'networking')
