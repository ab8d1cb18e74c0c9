-- Accident rows the summary leaves out, with the reason.
SELECT num_acc, jour, mois, an, hrmn, lum, dep, com, agg, "int", atm, col, adr, lat, "long",
       CASE WHEN com IS NULL THEN 'missing_commune' ELSE 'bad_month' END AS reason
FROM caract
WHERE com IS NULL
   OR NOT coalesce(regexp_matches(trim(mois), '^[+-]?[0-9]+$') AND TRY_CAST(trim(mois) AS INTEGER) BETWEEN 1 AND 12, false)
