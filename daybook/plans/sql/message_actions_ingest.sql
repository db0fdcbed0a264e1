-- Valid messenger rows, unchanged, with their date.
SELECT *, CAST(time AS DATE) AS date
FROM message_actions
WHERE user_id IS NOT NULL
  AND time <= received_at AND time >= received_at - INTERVAL 30 DAY
