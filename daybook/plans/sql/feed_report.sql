-- The full daily feed table: activity, platform split, new users and shares
-- (the messenger-style joins drop a day missing from any part).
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
)
SELECT * FROM report
