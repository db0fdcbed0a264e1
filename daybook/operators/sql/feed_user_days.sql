-- One row per (date, user) of feed activity.
SELECT CAST(time AS DATE) AS date, user_id, MAX(os) AS os,
       CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts
FROM feed_actions
WHERE user_id IS NOT NULL
GROUP BY 1, 2
