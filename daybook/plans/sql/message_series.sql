-- Chart rows of the messenger part: three panels from the messenger table and
-- the both-services line; the x range comes from the messenger table.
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
),
cross_users AS (
SELECT f.date, CAST(COUNT(DISTINCT f.user_id) AS BIGINT) AS active_users
FROM (SELECT CAST(time AS DATE) AS date, user_id FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1) f
JOIN (SELECT CAST(time AS DATE) AS date, user_id FROM message_actions WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1) m
  USING (date, user_id)
GROUP BY 1
),
p AS (
  SELECT 'messenger' AS report, 'dau' AS panel, 'line' AS kind, 'dau' AS series, date, CAST(dau AS DOUBLE) AS value FROM mreport
  UNION ALL SELECT 'messenger' AS report, 'platform' AS panel, 'bar' AS kind, 'android_users' AS series, date, CAST(android_users AS DOUBLE) AS value FROM mreport
  UNION ALL SELECT 'messenger' AS report, 'platform' AS panel, 'bar' AS kind, 'ios_users' AS series, date, CAST(ios_users AS DOUBLE) AS value FROM mreport
  UNION ALL SELECT 'messenger' AS report, 'messages' AS panel, 'bar' AS kind, 'messages' AS series, date, CAST(messages AS DOUBLE) AS value FROM mreport
  UNION ALL SELECT 'messenger', 'both_services', 'line', 'active_users', date, CAST(active_users AS DOUBLE) FROM cross_users
)
SELECT report, panel, kind, series, date, value,
       (SELECT MIN(date) FROM mreport) AS x_min, (SELECT MAX(date) FROM mreport) AS x_max
FROM p
