-- Accidents under different numbers within 500 metres and 60 minutes of each other.
WITH rows AS (
  SELECT DISTINCT num_acc,
         CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)')
              THEN CAST(replace(trim(lat), ',', '.') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(long), '[+-]?([0-9]+(,[0-9]*)?|,[0-9]+)')
              THEN CAST(replace(trim(long), ',', '.') AS DOUBLE) END AS lon,
         TRY_STRPTIME(trim(an) || '-' || CAST(TRY_CAST(trim(mois) AS INTEGER) AS VARCHAR) || '-'
                      || CAST(TRY_CAST(trim(jour) AS INTEGER) AS VARCHAR) || ' ' || trim(hrmn),
                      '%Y-%m-%d %H:%M') AS t
  FROM caract
  WHERE num_acc IS NOT NULL AND regexp_full_match(trim(an), '[0-9]{4}')
    AND regexp_full_match(trim(hrmn), '[0-9]{2}:[0-9]{2}')
), placed AS (
  SELECT num_acc, radians(lat) AS lat, radians(lon) AS lon, epoch(t) / 60 AS t FROM rows
  WHERE t IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
), pairs AS (
  SELECT a.num_acc, b.num_acc AS other_num_acc, abs(a.t - b.t) AS minutes,
         2 * 6371000 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2)
             + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS metres
  FROM placed a JOIN placed b ON b.t BETWEEN a.t - 60 AND a.t + 60 AND a.num_acc < b.num_acc
)
SELECT num_acc, other_num_acc, min(metres) AS metres, CAST(min(minutes) AS BIGINT) AS minutes
FROM pairs WHERE metres <= 500 GROUP BY num_acc, other_num_acc
