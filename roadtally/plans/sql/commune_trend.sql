-- Accidents per commune in February to December against the month before.
WITH a AS (
WITH t AS (
  SELECT num_acc, com, trim(mois) AS tm, substr(com, 1, 5) AS c FROM caract
), m AS (
  SELECT *, CASE WHEN regexp_matches(tm, '^[+-]?[0-9]+$') THEN TRY_CAST(tm AS INTEGER) END AS mi FROM t
)
SELECT num_acc,
       lpad(CAST(mi AS VARCHAR), 2, '0') AS mois,
       com,
       CASE WHEN starts_with(c, '75') THEN '75056'
            WHEN starts_with(c, '69') AND c <> '69000' THEN '69123'
            WHEN starts_with(c, '13') AND c <> '13000' THEN '13055'
            WHEN length(c) >= 5 THEN c
            WHEN starts_with(c, '-') OR starts_with(c, '+') THEN substr(c, 1, 1) || lpad(substr(c, 2), 4, '0')
            ELSE lpad(c, 5, '0') END AS com_insee
FROM m
WHERE com IS NOT NULL AND mi BETWEEN 1 AND 12
), n AS (
  SELECT com_insee, CAST(mois AS INTEGER) AS m, count(num_acc) AS k FROM a GROUP BY ALL
), g AS (
  SELECT com_insee, m FROM (SELECT DISTINCT com_insee FROM a), range(2, 13) t(m)
)
SELECT g.com_insee, lpad(CAST(g.m AS VARCHAR), 2, '0') AS mois,
       CAST(coalesce(x.k, 0) AS BIGINT) AS nbr_accidents,
       CAST(coalesce(p.k, 0) AS BIGINT) AS previous_accidents,
       CAST(coalesce(x.k, 0) - coalesce(p.k, 0) AS BIGINT) AS change,
       coalesce(x.k, 0) - coalesce(p.k, 0) >= 5 AND coalesce(x.k, 0) >= 2 * coalesce(p.k, 0) AS sharp_rise
FROM g LEFT JOIN n x ON x.com_insee = g.com_insee AND x.m = g.m
       LEFT JOIN n p ON p.com_insee = g.com_insee AND p.m = g.m - 1
