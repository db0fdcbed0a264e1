WITH events AS (
    SELECT user_id, time, 1 AS bit FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, time, 2 AS bit FROM message_actions WHERE user_id IS NOT NULL
), marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS pause
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY user_id ORDER BY time) AS session
    FROM marked
), sessions AS (
    SELECT user_id, min(time) AS first_time, max(time) AS last_time, count(*) AS events, bit_or(bit) AS services
    FROM numbered
    GROUP BY user_id, session
)
SELECT CAST(first_time AS DATE) AS date,
       count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       CAST(sum(events) AS BIGINT) AS events,
       count(*) FILTER (WHERE services = 3) AS both_services,
       CAST(sum(epoch_us(last_time) - epoch_us(first_time)) AS DOUBLE) / 1e6 / count(*) AS mean_seconds
FROM sessions
GROUP BY ALL
