-- Daily senders, distinct receivers, distinct directed sender-receiver pairs and messages.
SELECT CAST(time AS DATE) AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS senders,
       CAST(COUNT(DISTINCT receiver_id) AS BIGINT) AS receivers,
       CAST(COUNT(DISTINCT (user_id, receiver_id)) FILTER (WHERE receiver_id IS NOT NULL) AS BIGINT) AS pairs,
       CAST(COUNT(*) AS BIGINT) AS messages
FROM message_actions
WHERE user_id IS NOT NULL
  AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1
