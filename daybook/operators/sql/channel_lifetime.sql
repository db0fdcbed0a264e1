-- Kaplan-Meier estimate of how long users of each channel stay, users still active at the end censored.
WITH sound AS (
  SELECT user_id, CAST(time AS DATE) AS date, source
  FROM feed_actions
  WHERE user_id IS NOT NULL AND time <= received_at AND time >= received_at - INTERVAL 30 DAY
), spans AS (
  SELECT user_id, min(date) AS first_day, max(date) AS last_day FROM sound GROUP BY 1
), users AS (
  SELECT user_id, last_day - first_day AS days,
         last_day < (SELECT max(date) FROM sound) - 7 AS lost,
         CASE WHEN bool_or(source = 'ads') THEN 'ads' WHEN bool_or(source = 'organic') THEN 'organic' ELSE 'other' END AS channel
  FROM spans JOIN sound USING (user_id)
  WHERE date = first_day
  GROUP BY ALL
), lost_at AS (
  SELECT channel, days, count(*) AS lost FROM users WHERE lost GROUP BY ALL
), risks AS (
  SELECT l.*, (SELECT count(*) FROM users u WHERE u.channel = l.channel AND u.days >= l.days) AS at_risk FROM lost_at l
)
SELECT channel, CAST(days AS INTEGER) AS lifetime_days, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY channel ORDER BY days) AS survival
FROM risks
