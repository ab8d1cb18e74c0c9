-- Usable accident rows (commune present, month 1-12) with normalised code.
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
