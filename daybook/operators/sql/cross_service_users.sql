-- Users with a feed row and a sent message on the same day (inner join, then distinct).
SELECT f.date, CAST(COUNT(DISTINCT f.user_id) AS BIGINT) AS active_users
FROM (SELECT CAST(time AS DATE) AS date, user_id FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1) f
JOIN (SELECT CAST(time AS DATE) AS date, user_id FROM message_actions WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1) m
  USING (date, user_id)
GROUP BY 1
