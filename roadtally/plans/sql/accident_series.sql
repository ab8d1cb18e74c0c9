-- Accidents on one road, each at most 24 hours after the one before.
WITH times AS (
  SELECT num_acc, min(TRY_STRPTIME(trim(an) || '-' || CAST(TRY_CAST(trim(mois) AS INTEGER) AS VARCHAR) || '-'
                      || CAST(TRY_CAST(trim(jour) AS INTEGER) AS VARCHAR) || ' ' || trim(hrmn),
                      '%Y-%m-%d %H:%M')) AS t
  FROM caract
  WHERE num_acc IS NOT NULL AND regexp_full_match(trim(an), '[0-9]{4}')
    AND regexp_full_match(trim(hrmn), '[0-9]{2}:[0-9]{2}')
  GROUP BY num_acc
), placed AS (
  SELECT DISTINCT c.num_acc, c.dep, regexp_replace(upper(l.voie), '\s', '', 'g') AS road
  FROM caract c JOIN lieux l ON c.num_acc = l.num_acc
  WHERE regexp_replace(l.voie, '\s', '', 'g') <> ''
), steps AS (
  SELECT dep, road, num_acc, t,
         coalesce(t - lag(t) OVER w > INTERVAL 24 HOURS, true) AS begins
  FROM placed JOIN times USING (num_acc) WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY dep, road ORDER BY t, num_acc)
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY dep, road ORDER BY t, num_acc) AS series FROM steps
)
SELECT dep, road, strftime(min(t), '%Y-%m-%d %H:%M') AS started_at,
       strftime(max(t), '%Y-%m-%d %H:%M') AS ended_at, count(*) AS nbr_accidents
FROM numbered GROUP BY dep, road, series HAVING count(*) >= 2
