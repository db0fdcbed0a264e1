-- Views, likes, reach and CTR of every post on every day it was acted on.
SELECT CAST(time AS DATE) AS date, post_id,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
FROM feed_actions
GROUP BY 1, 2
