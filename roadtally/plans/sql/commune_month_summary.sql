-- Commune-month summary: counts, sums and half-even rounded mean severity.
WITH e AS (
WITH codes AS (
  SELECT num_acc, com, trim(mois) AS tm, substr(com, 1, 5) AS c FROM caract
), acc AS (
  SELECT num_acc,
         lpad(CAST(TRY_CAST(tm AS INTEGER) AS VARCHAR), 2, '0') AS mois,
         CASE WHEN starts_with(c, '75') THEN '75056'
              WHEN starts_with(c, '69') AND c <> '69000' THEN '69123'
              WHEN starts_with(c, '13') AND c <> '13000' THEN '13055'
              WHEN length(c) >= 5 THEN c
              WHEN starts_with(c, '-') OR starts_with(c, '+') THEN substr(c, 1, 1) || lpad(substr(c, 2), 4, '0')
              ELSE lpad(c, 5, '0') END AS com_insee
  FROM codes
  WHERE com IS NOT NULL AND regexp_matches(tm, '^[+-]?[0-9]+$') AND TRY_CAST(tm AS INTEGER) BETWEEN 1 AND 12
), v AS (SELECT num_acc, count(*) AS n FROM vehicules GROUP BY num_acc
), u AS (SELECT num_acc, count(*) FILTER (WHERE sexe = '1') AS h, count(*) FILTER (WHERE sexe = '2') AS f, max(grav) AS g
         FROM usagers GROUP BY num_acc)
SELECT acc.num_acc, acc.mois, acc.com_insee,
       CAST(coalesce(v.n, 0) AS BIGINT) AS veh_count,
       CAST(coalesce(u.h, 0) AS BIGINT) AS nb_1,
       CAST(coalesce(u.f, 0) AS BIGINT) AS nb_2,
       u.g AS grav_max
FROM acc LEFT JOIN v ON acc.num_acc = v.num_acc LEFT JOIN u ON acc.num_acc = u.num_acc
)
SELECT mois, com_insee,
       CAST(count(num_acc) AS BIGINT) AS nbr_accidents,
       CAST(sum(veh_count) AS BIGINT) AS nbr_vehicules,
       CAST(sum(nb_1) AS BIGINT) AS nb_hommes,
       CAST(sum(nb_2) AS BIGINT) AS nb_femmes,
       round_even(avg(TRY_CAST(trim(grav_max) AS DOUBLE)) * 100, 0) / 100 AS grav_moyenne
FROM e GROUP BY mois, com_insee
