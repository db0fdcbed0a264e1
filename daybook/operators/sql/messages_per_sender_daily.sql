-- Senders, messages, average and maximum per sender, and the top sender (smallest id on ties).
WITH s AS (
  SELECT CAST(time AS DATE) AS date, user_id, COUNT(*) AS n
  FROM message_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY n DESC, user_id) AS rn FROM s
)
SELECT date,
       CAST(COUNT(*) AS BIGINT) AS senders,
       CAST(SUM(n) AS BIGINT) AS messages,
       CAST(SUM(n) AS DOUBLE) / COUNT(*) AS avg_per_sender,
       CAST(MAX(n) AS BIGINT) AS max_per_sender,
       MAX(CASE WHEN rn = 1 THEN user_id END) AS top_sender
FROM r
GROUP BY 1
