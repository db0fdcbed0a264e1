-- Daily distinct users per cleaned city: NFC, white space (Unicode, no-break space
-- included) trimmed at both ends and collapsed inside, then lower case; empty or
-- null is 'unknown'.
WITH c AS (
  SELECT CAST(time AS DATE) AS date, user_id,
         lower(regexp_replace(regexp_replace(nfc_normalize(coalesce(city, '')),
           '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
           '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS city
  FROM feed_actions
  WHERE user_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '{as_of}' - 7 AND DATE '{as_of}' - 1
)
SELECT date, CASE WHEN city = '' THEN 'unknown' ELSE city END AS city,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau
FROM c
GROUP BY 1, 2
