-- One row per (date, sender).
SELECT CAST(time AS DATE) AS date, user_id, MAX(os) AS os,
       CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(DISTINCT receiver_id) AS BIGINT) AS receivers
FROM message_actions
WHERE user_id IS NOT NULL
GROUP BY 1, 2
