-- Day-1 and day-7 retention of each (cohort date, channel).
WITH ud AS (
  SELECT user_id, CAST(time AS DATE) AS date,
         bool_or(source = 'ads') AS ads, bool_or(source = 'organic') AS organic
  FROM feed_actions WHERE user_id IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT user_id, MIN(date) AS cohort_date FROM ud GROUP BY 1
), cc AS (
  SELECT c.user_id, c.cohort_date,
         CASE WHEN ud.ads THEN 'ads' WHEN ud.organic THEN 'organic' ELSE 'other' END AS channel
  FROM c JOIN ud ON ud.user_id = c.user_id AND ud.date = c.cohort_date
)
SELECT cohort_date, channel,
       CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ud d WHERE d.user_id = cc.user_id AND d.date = cc.cohort_date + 1)) AS BIGINT) AS retained_d1,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ud d WHERE d.user_id = cc.user_id AND d.date = cc.cohort_date + 7)) AS BIGINT) AS retained_d7
FROM cc
GROUP BY 1, 2
