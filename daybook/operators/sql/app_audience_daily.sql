-- Daily app DAU split into feed-only, messenger-only and both.
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions
           WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1),
     m AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM message_actions
           WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1),
     a AS (SELECT coalesce(f.date, m.date) AS date, f.user_id AS fu, m.user_id AS mu
           FROM f FULL OUTER JOIN m ON f.date = m.date AND f.user_id = m.user_id)
SELECT date,
       CAST(COUNT(*) AS BIGINT) AS app_dau,
       CAST(COUNT(*) FILTER (WHERE mu IS NULL) AS BIGINT) AS feed_only,
       CAST(COUNT(*) FILTER (WHERE fu IS NULL) AS BIGINT) AS message_only,
       CAST(COUNT(*) FILTER (WHERE fu IS NOT NULL AND mu IS NOT NULL) AS BIGINT) AS both_services
FROM a
GROUP BY 1
