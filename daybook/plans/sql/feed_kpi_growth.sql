-- Latest value and day-over-day growth of each feed KPI.
WITH kpis AS (
  SELECT CAST(time AS DATE) AS date,
         CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY date DESC) AS rn,
         LEAD(date) OVER (ORDER BY date DESC) AS prev_date, LEAD(dau) OVER (ORDER BY date DESC) AS prev_dau, LEAD(views) OVER (ORDER BY date DESC) AS prev_views, LEAD(likes) OVER (ORDER BY date DESC) AS prev_likes, LEAD(ctr) OVER (ORDER BY date DESC) AS prev_ctr
  FROM kpis
), latest AS (SELECT * FROM ranked WHERE rn = 1), long AS (
  SELECT 'dau' AS metric, date, prev_date, CAST(dau AS DOUBLE) AS cur, CAST(prev_dau AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'views' AS metric, date, prev_date, CAST(views AS DOUBLE) AS cur, CAST(prev_views AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'likes' AS metric, date, prev_date, CAST(likes AS DOUBLE) AS cur, CAST(prev_likes AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'ctr' AS metric, date, prev_date, CAST(ctr AS DOUBLE) AS cur, CAST(prev_ctr AS DOUBLE) AS prev FROM latest
)
SELECT metric, date, prev_date,
       round_even(cur * 10000, 0) / 10000 + 0.0 AS value,
       round_even(100.0 * (cur / NULLIF(prev, 0) - 1.0) * 100, 0) / 100 + 0.0 AS growth_pct
FROM long
