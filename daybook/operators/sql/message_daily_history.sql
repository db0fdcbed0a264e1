-- Daily senders and messages over the whole log.
SELECT CAST(time AS DATE) AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(COUNT(user_id) AS BIGINT) AS messages
FROM message_actions
WHERE user_id IS NOT NULL
GROUP BY 1
