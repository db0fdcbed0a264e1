-- Distinct users of the last day, week and month before a run date, of the whole log,
-- and of a range that ends before it starts.
WITH ranges(first_day, last_day) AS (
  VALUES (DATE '{as_of}' - 1, DATE '{as_of}' - 1), (DATE '{as_of}' - 7, DATE '{as_of}' - 1),
         (DATE '{as_of}' - 30, DATE '{as_of}' - 1), (DATE '1970-01-01', DATE '2999-12-31'),
         (DATE '{as_of}' - 1, DATE '{as_of}' - 7)
), rows AS (
  SELECT CAST(time AS DATE) AS date, user_id, 'f' AS service FROM feed_actions
  UNION ALL
  SELECT CAST(time AS DATE), user_id, 'm' FROM message_actions
)
SELECT first_day, last_day,
       COUNT(DISTINCT user_id) FILTER (WHERE service = 'f') AS feed_users,
       COUNT(DISTINCT user_id) FILTER (WHERE service = 'm') AS message_users,
       COUNT(DISTINCT user_id) AS app_users
FROM ranges LEFT JOIN rows ON date BETWEEN first_day AND last_day
GROUP BY 1, 2
