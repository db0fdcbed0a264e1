-- The full daily messenger table; the totals are unfiltered and the join keeps window days.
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
)
SELECT * FROM mreport
