-- Viewers who have not written before, those who then like, and those who then first write,
-- each within 24 hours of the view.
WITH first_message AS (
  SELECT user_id, min(time) AS written FROM message_actions WHERE user_id IS NOT NULL GROUP BY 1
), views AS (
  SELECT DISTINCT user_id, f.time, written
  FROM feed_actions f LEFT JOIN first_message USING (user_id)
  WHERE user_id IS NOT NULL AND action = 'view' AND (written IS NULL OR f.time <= written)
), likes AS (
  SELECT DISTINCT user_id, time FROM feed_actions WHERE user_id IS NOT NULL AND action = 'like'
), steps AS (
  SELECT v.user_id, CAST(v.time AS DATE) AS date, l.time IS NOT NULL AS liked,
         l.time <= v.written AND v.written <= v.time + INTERVAL 24 HOUR AS wrote
  FROM views v
  LEFT JOIN likes l ON l.user_id = v.user_id AND l.time BETWEEN v.time AND v.time + INTERVAL 24 HOUR
)
SELECT date,
       COUNT(DISTINCT user_id) AS viewers,
       COUNT(DISTINCT user_id) FILTER (WHERE liked) AS likers,
       COUNT(DISTINCT user_id) FILTER (WHERE wrote) AS new_senders
FROM steps
GROUP BY 1
