-- New users per channel with first dates from the archive plus the log.
WITH ft AS (
  SELECT user_id, source, MIN(start_date) AS start_date
  FROM (
    SELECT user_id, source, start_date FROM first_touch_archive
    UNION ALL
    SELECT user_id, source, CAST(time AS DATE) FROM feed_actions WHERE user_id IS NOT NULL
  )
  GROUP BY 1, 2
)
SELECT start_date AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS new_users,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_traffic,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_traffic
FROM ft
WHERE start_date BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1
