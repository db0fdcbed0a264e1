-- Each daily feed and messenger metric on as_of - 1 against as_of - 8.
WITH fd AS (
  SELECT CAST(time AS DATE) AS date,
         CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(COUNT(DISTINCT post_id) AS DOUBLE) AS posts,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
  FROM feed_actions GROUP BY 1
), md AS (
  SELECT CAST(time AS DATE) AS date, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(COUNT(*) AS DOUBLE) AS messages
  FROM message_actions WHERE user_id IS NOT NULL GROUP BY 1
), v AS (
  SELECT 'feed' AS service, 'dau' AS metric, date, dau AS v FROM fd
  UNION ALL SELECT 'feed', 'posts', date, posts FROM fd
  UNION ALL SELECT 'feed', 'views', date, views FROM fd
  UNION ALL SELECT 'feed', 'likes', date, likes FROM fd
  UNION ALL SELECT 'feed', 'ctr', date, ctr FROM fd
  UNION ALL SELECT 'messenger', 'dau', date, dau FROM md
  UNION ALL SELECT 'messenger', 'messages', date, messages FROM md
), k AS (
  SELECT * FROM (VALUES ('feed', 'dau'), ('feed', 'posts'), ('feed', 'views'), ('feed', 'likes'),
                        ('feed', 'ctr'), ('messenger', 'dau'), ('messenger', 'messages')) t(service, metric)
), j AS (
  SELECT k.service, k.metric,
         (SELECT v FROM v WHERE v.service = k.service AND v.metric = k.metric AND v.date = DATE '{as_of}' - 1) AS value,
         (SELECT v FROM v WHERE v.service = k.service AND v.metric = k.metric AND v.date = DATE '{as_of}' - 8) AS prev_value
  FROM k
)
SELECT service, metric, DATE '{as_of}' - 1 AS date, DATE '{as_of}' - 8 AS prev_date, value, prev_value,
       round_even(100.0 * (value / NULLIF(prev_value, 0) - 1.0) * 100, 0) / 100 + 0.0 AS growth_pct
FROM j
