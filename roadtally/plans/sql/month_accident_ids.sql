-- Distinct accident numbers of month 1.
SELECT DISTINCT num_acc FROM caract
WHERE com IS NOT NULL AND num_acc IS NOT NULL
  AND regexp_matches(trim(mois), '^[+-]?[0-9]+$') AND TRY_CAST(trim(mois) AS INTEGER) = 1
