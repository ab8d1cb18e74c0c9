-- Men and women per accident.
SELECT num_acc, CAST(count(*) FILTER (WHERE sexe = '1') AS BIGINT) AS nb_1, CAST(count(*) FILTER (WHERE sexe = '2') AS BIGINT) AS nb_2
FROM usagers GROUP BY num_acc
