-- Road-user rows of month 1's accidents.
SELECT * FROM usagers WHERE num_acc IN (
  SELECT num_acc FROM caract
  WHERE com IS NOT NULL AND regexp_matches(trim(mois), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(mois) AS INTEGER) = 1)
