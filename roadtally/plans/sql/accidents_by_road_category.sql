-- Accidents per month, road category and speed limit; one road per accident.
WITH l AS (
  SELECT num_acc, catr, CASE WHEN regexp_matches(trim(vma), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(vma) AS BIGINT) END AS vma
  FROM lieux
), r AS (
  SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY catr, vma DESC NULLS LAST) = 1
), c AS (
  SELECT num_acc, CASE WHEN regexp_matches(trim(mois), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(mois) AS INTEGER) END AS m
  FROM caract WHERE num_acc IS NOT NULL
)
SELECT lpad(CAST(m AS VARCHAR), 2, '0') AS mois, catr, vma, count(*) AS nbr_accidents
FROM c LEFT JOIN r USING (num_acc) WHERE m BETWEEN 1 AND 12 GROUP BY ALL
