-- First feed day of each (user, source) pair over all history.
SELECT user_id, source, MIN(CAST(time AS DATE)) AS start_date
FROM feed_actions
WHERE user_id IS NOT NULL
GROUP BY 1, 2
