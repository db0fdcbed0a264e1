-- Rows per log and event day, rows received on a later day, and the latest arrival.
SELECT 'feed' AS log, CAST(time AS DATE) AS date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(time AS DATE)) AS BIGINT) AS late_rows,
       MAX(received_at) AS last_received_at
FROM feed_actions GROUP BY 1, 2
UNION ALL
SELECT 'messenger', CAST(time AS DATE), CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(time AS DATE)) AS BIGINT),
       MAX(received_at)
FROM message_actions GROUP BY 1, 2
