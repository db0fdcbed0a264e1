-- Rows, distinct events (all columns but received_at), repeats and exact copies per log and day.
WITH fe AS (
  SELECT CAST(time AS DATE) AS date, COUNT(*) AS n FROM feed_actions
  GROUP BY user_id, post_id, action, time, os, source, city
), fx AS (
  SELECT CAST(time AS DATE) AS date, COUNT(*) AS n FROM feed_actions
  GROUP BY user_id, post_id, action, time, os, source, city, received_at
), me AS (
  SELECT CAST(time AS DATE) AS date, COUNT(*) AS n FROM message_actions
  GROUP BY user_id, receiver_id, time, os
), mx AS (
  SELECT CAST(time AS DATE) AS date, COUNT(*) AS n FROM message_actions
  GROUP BY user_id, receiver_id, time, os, received_at
), e AS (
  SELECT 'feed' AS log, date, SUM(n) AS rows, COUNT(*) AS events FROM fe GROUP BY 1, 2
  UNION ALL SELECT 'messenger', date, SUM(n), COUNT(*) FROM me GROUP BY 1, 2
), x AS (
  SELECT 'feed' AS log, date, COUNT(*) AS distinct_rows FROM fx GROUP BY 1, 2
  UNION ALL SELECT 'messenger', date, COUNT(*) FROM mx GROUP BY 1, 2
)
SELECT e.log, e.date, CAST(e.rows AS BIGINT) AS rows, CAST(e.events AS BIGINT) AS events,
       CAST(e.rows - e.events AS BIGINT) AS repeated_rows,
       CAST(e.rows - x.distinct_rows AS BIGINT) AS exact_copies
FROM e JOIN x USING (log, date)
