-- Latest value and day-over-day growth of messenger senders and messages.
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
