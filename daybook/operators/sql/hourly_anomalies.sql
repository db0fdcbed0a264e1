WITH bounds AS (
    SELECT DATE '{as_of}' AS as_of
), hourly AS (
    SELECT CAST(time AS DATE) AS date, hour(time) AS hour, 'feed' AS service,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE action = 'view') AS views,
           count(*) FILTER (WHERE action = 'like') AS likes,
           NULL AS senders, NULL AS messages
    FROM feed_actions
    GROUP BY ALL
    UNION ALL
    SELECT CAST(time AS DATE), hour(time), 'messenger', NULL, NULL, NULL, count(DISTINCT user_id), count(user_id)
    FROM message_actions
    GROUP BY ALL
), long_form AS (
    UNPIVOT hourly ON users, views, likes, senders, messages INTO NAME metric VALUE value
), spine AS (
    SELECT k.service, k.metric, h.hour, as_of - CAST(d.back AS INTEGER) AS date, d.back
    FROM bounds, range(24) h(hour), range(1, 9) d(back),
         (VALUES ('feed', 'users'), ('feed', 'views'), ('feed', 'likes'),
                 ('messenger', 'senders'), ('messenger', 'messages')) k(service, metric)
), filled AS (
    SELECT s.service, s.metric, s.hour, s.back, coalesce(l.value, 0) AS value
    FROM spine s
    LEFT JOIN long_form l
      ON l.service = s.service AND l.metric = s.metric AND l.hour = s.hour AND l.date = s.date
), usual AS (
    SELECT service, metric, hour, CAST(median(value) AS BIGINT) AS usual
    FROM filled
    WHERE back > 1
    GROUP BY ALL
), spread AS (
    SELECT service, metric, hour, usual, CAST(median(abs(value - usual)) AS BIGINT) AS spread
    FROM filled
    JOIN usual USING (service, metric, hour)
    WHERE back > 1
    GROUP BY ALL
)
SELECT service, metric, CAST(hour AS INTEGER) AS hour, value, usual, spread
FROM filled
JOIN spread USING (service, metric, hour)
WHERE back = 1 AND abs(value - usual) > 3 * spread
