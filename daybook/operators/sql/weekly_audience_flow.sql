WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week_start
    FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
    WHERE user_id IS NOT NULL
), firsts AS (
    SELECT user_id, min(week_start) AS first_week FROM active GROUP BY user_id
), weeks AS (
    SELECT week_start, count(*) AS users FROM active GROUP BY week_start
), flow AS (
    SELECT a.week_start,
           count(*) AS active_users,
           count(*) FILTER (WHERE a.week_start = f.first_week) AS new_users,
           count(p.user_id) AS retained_users
    FROM active a
    JOIN firsts f ON f.user_id = a.user_id
    LEFT JOIN active p ON p.user_id = a.user_id AND p.week_start = a.week_start - 7
    GROUP BY a.week_start
)
SELECT flow.week_start, active_users, new_users, retained_users,
       active_users - new_users - retained_users AS returned_users,
       coalesce(weeks.users, 0) - retained_users AS lost_users
FROM flow
LEFT JOIN weeks ON weeks.week_start = flow.week_start - 7
