-- Segments by platform, channel and city whose part in the last day's change of DAU or CTR
-- exceeds 1% of the day before, from all combinations; a segment around a narrower one is left out.
WITH cleaned AS (
  SELECT CAST(time AS DATE) AS date, user_id, action, os, source,
         nullif(nullif(lower(regexp_replace(regexp_replace(nfc_normalize(coalesce(city, '')),
           '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
           '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), ''), 'unknown') AS city
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '{as_of}' - 2 AND DATE '{as_of}' - 1
), users AS (
  SELECT date, user_id,
         CASE WHEN user_id IS NOT NULL THEN max(os) END AS platform,
         CASE WHEN user_id IS NOT NULL THEN max(source) END AS channel,
         CASE WHEN user_id IS NOT NULL THEN max(city) END AS city,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM cleaned
  GROUP BY date, user_id
), days AS (
  SELECT a.dau AS dau0, b.dau AS dau1, a.views AS v0, b.views AS v1, a.likes AS l0, b.likes AS l1
  FROM (SELECT count(user_id) AS dau, sum(views) AS views, sum(likes) AS likes FROM users WHERE date = DATE '{as_of}' - 2 HAVING count(*) > 0) a,
       (SELECT count(user_id) AS dau, sum(views) AS views, sum(likes) AS likes FROM users WHERE date = DATE '{as_of}' - 1 HAVING count(*) > 0) b
), segments AS (
  SELECT platform, channel, city, grouping(platform) AS gp, grouping(channel) AS gc, grouping(city) AS gt,
         count(user_id) FILTER (WHERE date = DATE '{as_of}' - 2) AS u0, count(user_id) FILTER (WHERE date = DATE '{as_of}' - 1) AS u1,
         coalesce(sum(views) FILTER (WHERE date = DATE '{as_of}' - 2), 0) AS sv0, coalesce(sum(views) FILTER (WHERE date = DATE '{as_of}' - 1), 0) AS sv1,
         coalesce(sum(likes) FILTER (WHERE date = DATE '{as_of}' - 2), 0) AS sl0, coalesce(sum(likes) FILTER (WHERE date = DATE '{as_of}' - 1), 0) AS sl1
  FROM users
  GROUP BY CUBE (platform, channel, city)
), measured AS (
  SELECT 'dau' AS metric, platform, channel, city, CAST(u1 - u0 AS DOUBLE) AS contribution, CAST(NULL AS DOUBLE) AS rate_effect, 0.01 * dau0 AS least
  FROM segments, days
  WHERE (gp = 1 OR platform IS NOT NULL) AND (gc = 1 OR channel IS NOT NULL) AND (gt = 1 OR city IS NOT NULL) AND gp + gc + gt < 3
  UNION ALL
  SELECT 'ctr', platform, channel, city,
         sl1 / v1 - sl0 / v0 - (l0 / v0 + l1 / v1) / 2 * (sv1 / v1 - sv0 / v0),
         coalesce((sv0 / v0 + sv1 / v1) / 2 * (sl1 / nullif(sv1, 0) - sl0 / nullif(sv0, 0)), 0),
         0.01 * l0 / v0
  FROM segments, days
  WHERE (gp = 1 OR platform IS NOT NULL) AND (gc = 1 OR channel IS NOT NULL) AND (gt = 1 OR city IS NOT NULL) AND gp + gc + gt < 3
    AND v0 > 0 AND v1 > 0
), large AS (
  SELECT * FROM measured WHERE abs(contribution) > least
)
SELECT metric,
       concat_ws('+', CASE WHEN platform IS NOT NULL THEN 'platform' END, CASE WHEN channel IS NOT NULL THEN 'channel' END,
                 CASE WHEN city IS NOT NULL THEN 'city' END) AS attributes,
       platform, channel, city, contribution, rate_effect, contribution - rate_effect AS mix_effect
FROM large s
WHERE NOT EXISTS (
  SELECT 1 FROM large n
  WHERE n.metric = s.metric
    AND (s.platform IS NULL OR n.platform = s.platform) AND (s.channel IS NULL OR n.channel = s.channel) AND (s.city IS NULL OR n.city = s.city)
    AND (n.platform IS NOT NULL)::INT + (n.channel IS NOT NULL)::INT + (n.city IS NOT NULL)::INT
      > (s.platform IS NOT NULL)::INT + (s.channel IS NOT NULL)::INT + (s.city IS NOT NULL)::INT)
