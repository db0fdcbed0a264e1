-- Archived first dates merged with the feed log by the earlier date.
SELECT user_id, source, MIN(start_date) AS start_date
FROM (
  SELECT user_id, source, start_date FROM first_touch_archive
  UNION ALL
  SELECT user_id, source, CAST(time AS DATE) FROM feed_actions WHERE user_id IS NOT NULL
)
GROUP BY 1, 2
