-- Chart rows of the morning feed report: four line panels over the window.
WITH kpis AS (
  SELECT CAST(time AS DATE) AS date,
         CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1
),
p AS (
  SELECT 'feed_kpi' AS report, 'dau' AS panel, 'line' AS kind, 'dau' AS series, date, CAST(dau AS DOUBLE) AS value FROM kpis
  UNION ALL SELECT 'feed_kpi' AS report, 'likes' AS panel, 'line' AS kind, 'likes' AS series, date, CAST(likes AS DOUBLE) AS value FROM kpis
  UNION ALL SELECT 'feed_kpi' AS report, 'views' AS panel, 'line' AS kind, 'views' AS series, date, CAST(views AS DOUBLE) AS value FROM kpis
  UNION ALL SELECT 'feed_kpi' AS report, 'ctr' AS panel, 'line' AS kind, 'ctr' AS series, date, CAST(ctr AS DOUBLE) AS value FROM kpis
)
SELECT report, panel, kind, series, date, value,
       (SELECT MIN(date) FROM kpis) AS x_min, (SELECT MAX(date) FROM kpis) AS x_max
FROM p
