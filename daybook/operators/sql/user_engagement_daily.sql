-- Per (date, user): feed views, likes and messages sent.
WITH f AS (
  SELECT CAST(time AS DATE) AS date, user_id,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1, 2
), m AS (
  SELECT CAST(time AS DATE) AS date, user_id, COUNT(*) AS messages
  FROM message_actions WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1, 2
)
SELECT coalesce(f.date, m.date) AS date, coalesce(f.user_id, m.user_id) AS user_id,
       CAST(coalesce(f.views, 0) AS BIGINT) AS views,
       CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(m.messages, 0) AS BIGINT) AS messages
FROM f FULL OUTER JOIN m ON f.date = m.date AND f.user_id = m.user_id
