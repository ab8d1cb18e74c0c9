-- Accidents per commune as twelve month columns plus total.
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
)
SELECT com_insee,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '01') AS BIGINT) AS m01,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '02') AS BIGINT) AS m02,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '03') AS BIGINT) AS m03,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '04') AS BIGINT) AS m04,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '05') AS BIGINT) AS m05,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '06') AS BIGINT) AS m06,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '07') AS BIGINT) AS m07,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '08') AS BIGINT) AS m08,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '09') AS BIGINT) AS m09,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '10') AS BIGINT) AS m10,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '11') AS BIGINT) AS m11,
       CAST(count(*) FILTER (WHERE num_acc IS NOT NULL AND mois = '12') AS BIGINT) AS m12,
       CAST(count(num_acc) AS BIGINT) AS total
FROM a GROUP BY com_insee
