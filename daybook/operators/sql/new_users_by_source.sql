-- Daily users first seen (per channel) in the window, first touch over all history.
WITH ft AS (
  SELECT user_id, source, MIN(CAST(time AS DATE)) AS start_date
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT start_date AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS new_users,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_traffic,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_traffic
FROM ft
WHERE start_date BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1
