-- Accidents by month, department and road category with all subtotals.
WITH acc AS (
  SELECT num_acc, dep, lpad(CAST(TRY_CAST(trim(mois) AS INTEGER) AS VARCHAR), 2, '0') AS mois
  FROM caract
  WHERE com IS NOT NULL AND regexp_matches(trim(mois), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(mois) AS INTEGER) BETWEEN 1 AND 12
), v AS (SELECT num_acc, count(*) AS n FROM vehicules GROUP BY num_acc
), u AS (SELECT num_acc, max(grav) AS g FROM usagers GROUP BY num_acc
), l AS (SELECT num_acc, min(catr) AS catr FROM lieux GROUP BY num_acc
), rows AS (
  SELECT acc.*, catr, coalesce(n, 0) AS n,
         CASE WHEN regexp_full_match(trim(g), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(g) AS DOUBLE) END AS g
  FROM acc LEFT JOIN v USING (num_acc) LEFT JOIN u USING (num_acc) LEFT JOIN l USING (num_acc)
)
SELECT grouping(mois) = 1 AS all_mois, grouping(dep) = 1 AS all_dep, grouping(catr) = 1 AS all_catr,
       mois, dep, catr, count(num_acc) AS nbr_accidents, CAST(sum(n) AS BIGINT) AS nbr_vehicules,
       round_even(avg(g) * 100, 0) / 100 AS grav_moyenne
FROM rows GROUP BY CUBE (mois, dep, catr)
