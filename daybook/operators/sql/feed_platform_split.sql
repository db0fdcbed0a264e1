-- Daily feed users per platform, one platform (the greatest os value) per user-day.
WITH ud AS (
  SELECT CAST(time AS DATE) AS date, user_id, MAX(os) AS os
  FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
  GROUP BY 1, 2
)
SELECT date,
       CAST(COUNT(*) FILTER (WHERE os = 'iOS') AS BIGINT) AS ios_users,
       CAST(COUNT(*) FILTER (WHERE os = 'Android') AS BIGINT) AS android_users
FROM ud
GROUP BY 1
