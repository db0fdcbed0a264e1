WITH feed AS (
    SELECT *, CAST(time AS DATE) AS date,
           received_at <= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR AS known
    FROM feed_actions
), messages AS (
    SELECT *, CAST(time AS DATE) AS date,
           received_at <= CAST(CAST(time AS DATE) + 1 AS TIMESTAMP) + INTERVAL 11 HOUR AS known
    FROM message_actions
    WHERE user_id IS NOT NULL
), feed_now AS (
    SELECT date, count(DISTINCT user_id) AS dau, count(DISTINCT post_id) AS posts,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed GROUP BY date
), feed_then AS (
    SELECT date, count(DISTINCT user_id) AS dau, count(DISTINCT post_id) AS posts,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed WHERE known GROUP BY date
), messages_now AS (
    SELECT date, count(DISTINCT user_id) AS dau, count(*) AS messages FROM messages GROUP BY date
), messages_then AS (
    SELECT date, count(DISTINCT user_id) AS dau, count(*) AS messages FROM messages WHERE known GROUP BY date
), compared AS (
    SELECT 'feed' AS service, date, 'dau' AS metric, t.dau::DOUBLE AS reported_value, n.dau::DOUBLE AS current_value
    FROM feed_now n LEFT JOIN feed_then t USING (date)
    UNION ALL
    SELECT 'feed', date, 'posts', t.posts, n.posts FROM feed_now n LEFT JOIN feed_then t USING (date)
    UNION ALL
    SELECT 'feed', date, 'views', t.views, n.views FROM feed_now n LEFT JOIN feed_then t USING (date)
    UNION ALL
    SELECT 'feed', date, 'likes', t.likes, n.likes FROM feed_now n LEFT JOIN feed_then t USING (date)
    UNION ALL
    SELECT 'feed', date, 'ctr', t.likes / nullif(t.views, 0), n.likes / nullif(n.views, 0)
    FROM feed_now n LEFT JOIN feed_then t USING (date)
    UNION ALL
    SELECT 'messenger', date, 'dau', t.dau, n.dau FROM messages_now n LEFT JOIN messages_then t USING (date)
    UNION ALL
    SELECT 'messenger', date, 'messages', t.messages, n.messages
    FROM messages_now n LEFT JOIN messages_then t USING (date)
)
SELECT * FROM compared WHERE reported_value IS DISTINCT FROM current_value
