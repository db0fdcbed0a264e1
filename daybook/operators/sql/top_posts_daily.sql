-- The k most viewed posts of each window day, ties to the smaller post_id.
WITH p AS (
  SELECT CAST(time AS DATE) AS date, post_id,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY date ORDER BY views DESC, post_id) AS INTEGER) AS rank
  FROM p WHERE views > 0
)
SELECT date, rank, post_id, views, likes FROM r WHERE rank <= {k}
