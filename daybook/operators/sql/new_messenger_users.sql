-- Users sending their first message ever on each window day, and those already in the feed.
WITH fm AS (
  SELECT user_id, MIN(CAST(time AS DATE)) AS date FROM message_actions
  WHERE user_id IS NOT NULL GROUP BY 1
), ff AS (
  SELECT user_id, MIN(CAST(time AS DATE)) AS feed_date FROM feed_actions
  WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT fm.date,
       CAST(COUNT(*) AS BIGINT) AS new_senders,
       CAST(COUNT(*) FILTER (WHERE ff.feed_date <= fm.date) AS BIGINT) AS also_in_feed
FROM fm LEFT JOIN ff USING (user_id)
WHERE fm.date BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
GROUP BY 1
