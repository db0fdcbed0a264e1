-- App-report metrics whose absolute day-over-day growth is at least the threshold.
WITH fg AS (
WITH act AS (
  SELECT CAST(time AS DATE) AS date,
         CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1
), ud AS (
  SELECT CAST(time AS DATE) AS date, user_id, MAX(os) AS os FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1, 2
), plat AS (
  SELECT date, CAST(COUNT(*) FILTER (WHERE os = 'iOS') AS BIGINT) AS ios_users,
         CAST(COUNT(*) FILTER (WHERE os = 'Android') AS BIGINT) AS android_users
  FROM ud GROUP BY 1
), ft AS (
  SELECT user_id, source, MIN(CAST(time AS DATE)) AS start_date
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2
), nu AS (
  SELECT start_date AS date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS new_users,
         CAST(COUNT(DISTINCT user_id) FILTER (WHERE source = 'ads') AS BIGINT) AS ads_traffic,
         CAST(COUNT(DISTINCT user_id) FILTER (WHERE source = 'organic') AS BIGINT) AS organic_traffic
  FROM ft WHERE start_date BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1
), report AS (
  SELECT date, dau, posts, views, likes, ctr, ios_users, android_users,
         new_users, ads_traffic, organic_traffic,
         round_even(100 * android_users / NULLIF(dau, 0) * 100, 0) / 100 + 0.0 AS android_users_p,
         round_even(100 * ios_users / NULLIF(dau, 0) * 100, 0) / 100 + 0.0 AS ios_users_p,
         round_even(100 * organic_traffic / NULLIF(new_users, 0) * 100, 0) / 100 + 0.0 AS organic_traffic_p,
         round_even(100 * ads_traffic / NULLIF(new_users, 0) * 100, 0) / 100 + 0.0 AS ads_traffic_p
  FROM act JOIN plat USING (date) JOIN nu USING (date)
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY date DESC) AS rn,
         LEAD(date) OVER (ORDER BY date DESC) AS prev_date, LEAD(dau) OVER (ORDER BY date DESC) AS prev_dau, LEAD(posts) OVER (ORDER BY date DESC) AS prev_posts, LEAD(views) OVER (ORDER BY date DESC) AS prev_views, LEAD(likes) OVER (ORDER BY date DESC) AS prev_likes, LEAD(ctr) OVER (ORDER BY date DESC) AS prev_ctr, LEAD(new_users) OVER (ORDER BY date DESC) AS prev_new_users
  FROM report
), latest AS (SELECT * FROM ranked WHERE rn = 1), long AS (
  SELECT 'dau' AS metric, date, prev_date, CAST(dau AS DOUBLE) AS cur, CAST(prev_dau AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'posts' AS metric, date, prev_date, CAST(posts AS DOUBLE) AS cur, CAST(prev_posts AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'views' AS metric, date, prev_date, CAST(views AS DOUBLE) AS cur, CAST(prev_views AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'likes' AS metric, date, prev_date, CAST(likes AS DOUBLE) AS cur, CAST(prev_likes AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'ctr' AS metric, date, prev_date, CAST(ctr AS DOUBLE) AS cur, CAST(prev_ctr AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'new_users' AS metric, date, prev_date, CAST(new_users AS DOUBLE) AS cur, CAST(prev_new_users AS DOUBLE) AS prev FROM latest
)
SELECT metric, date, prev_date,
       round_even(cur * 10000, 0) / 10000 + 0.0 AS value,
       round_even(100.0 * (cur / NULLIF(prev, 0) - 1.0) * 100, 0) / 100 + 0.0 AS growth_pct
FROM long
), mg AS (
WITH ma AS (
  SELECT CAST(time AS DATE) AS date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(COUNT(user_id) AS BIGINT) AS messages
  FROM message_actions WHERE user_id IS NOT NULL GROUP BY 1
), mud AS (
  SELECT CAST(time AS DATE) AS date, user_id, MAX(os) AS os FROM message_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1 GROUP BY 1, 2
), mplat AS (
  SELECT date, CAST(COUNT(*) FILTER (WHERE os = 'iOS') AS BIGINT) AS ios_users,
         CAST(COUNT(*) FILTER (WHERE os = 'Android') AS BIGINT) AS android_users
  FROM mud GROUP BY 1
), mreport AS (
  SELECT date, dau, messages, ios_users, android_users,
         round_even(100 * android_users / NULLIF(dau, 0) * 100, 0) / 100 + 0.0 AS android_users_p,
         round_even(100 * ios_users / NULLIF(dau, 0) * 100, 0) / 100 + 0.0 AS ios_users_p
  FROM ma JOIN mplat USING (date)
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY date DESC) AS rn,
         LEAD(date) OVER (ORDER BY date DESC) AS prev_date, LEAD(dau) OVER (ORDER BY date DESC) AS prev_dau, LEAD(messages) OVER (ORDER BY date DESC) AS prev_messages
  FROM mreport
), latest AS (SELECT * FROM ranked WHERE rn = 1), long AS (
  SELECT 'dau' AS metric, date, prev_date, CAST(dau AS DOUBLE) AS cur, CAST(prev_dau AS DOUBLE) AS prev FROM latest
  UNION ALL SELECT 'messages' AS metric, date, prev_date, CAST(messages AS DOUBLE) AS cur, CAST(prev_messages AS DOUBLE) AS prev FROM latest
)
SELECT metric, date, prev_date,
       round_even(cur * 10000, 0) / 10000 + 0.0 AS value,
       round_even(100.0 * (cur / NULLIF(prev, 0) - 1.0) * 100, 0) / 100 + 0.0 AS growth_pct
FROM long
)
SELECT 'feed' AS service, metric, date, prev_date, value, growth_pct FROM fg
WHERE growth_pct IS NOT NULL AND abs(growth_pct) >= {threshold}
UNION ALL
SELECT 'messenger', metric, date, prev_date, value, growth_pct FROM mg
WHERE growth_pct IS NOT NULL AND abs(growth_pct) >= {threshold}
