-- Rolling 30-day distinct active users for each day of the report window.
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions WHERE user_id IS NOT NULL),
     m AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM message_actions WHERE user_id IS NOT NULL),
     d AS (SELECT CAST(g AS DATE) AS date
           FROM generate_series(DATE '{as_of}' - 7, DATE '{as_of}' - 1, INTERVAL 1 DAY) t(g))
SELECT d.date,
       (SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) FROM f WHERE f.date BETWEEN d.date - 29 AND d.date) AS feed_mau,
       (SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) FROM m WHERE m.date BETWEEN d.date - 29 AND d.date) AS message_mau,
       (SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) FROM (SELECT * FROM f UNION ALL SELECT * FROM m) a
         WHERE a.date BETWEEN d.date - 29 AND d.date) AS app_mau,
       (SELECT COUNT(DISTINCT user_id) FROM f WHERE f.date = d.date)::DOUBLE
         / NULLIF((SELECT COUNT(DISTINCT user_id) FROM f WHERE f.date BETWEEN d.date - 29 AND d.date), 0) AS feed_stickiness
FROM d
