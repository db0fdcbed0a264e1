-- Daily senders and messages for the 7 days before the run date.
SELECT CAST(time AS DATE) AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(COUNT(user_id) AS BIGINT) AS messages
FROM message_actions
WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1
