-- Daily users, views, likes and CTR per stored os value.
SELECT CAST(time AS DATE) AS date, os,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1, 2
