-- Senders and messages per (date, hour).
SELECT CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS senders,
       CAST(COUNT(*) AS BIGINT) AS messages
FROM message_actions
WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1, 2
