-- Valid feed rows, unchanged, with their date.
SELECT *, CAST(time AS DATE) AS date
FROM feed_actions
WHERE user_id IS NOT NULL AND action IN ('view', 'like')
  AND time <= received_at AND time >= received_at - INTERVAL 30 DAY
