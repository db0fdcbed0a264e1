-- Feed users, views and likes per (date, hour).
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1, 2
