-- Daily user-days with two or more distinct os values, per service.
WITH r AS (
  SELECT 'feed' AS service, CAST(time AS DATE) AS date, user_id, os FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
  UNION ALL
  SELECT 'messenger', CAST(time AS DATE), user_id, os FROM message_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
), u AS (
  SELECT service, date, user_id, COUNT(DISTINCT os) AS n,
         bool_or(os = 'iOS') AS ios, bool_or(os = 'Android') AS android
  FROM r GROUP BY 1, 2, 3
)
SELECT service, date,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS multi_os_users,
       CAST(COUNT(*) FILTER (WHERE n >= 2 AND ios AND android) AS BIGINT) AS ios_and_android
FROM u GROUP BY 1, 2
