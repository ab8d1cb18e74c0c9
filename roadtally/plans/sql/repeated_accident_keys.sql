-- Accident numbers on two or more rows and their distinct versions.
WITH c AS (SELECT num_acc, count(*) AS row_count FROM caract WHERE num_acc IS NOT NULL GROUP BY num_acc HAVING count(*) >= 2),
v AS (SELECT num_acc, count(*) AS versions FROM (SELECT DISTINCT num_acc, jour, mois, an, hrmn, lum, dep, com, agg, "int", atm, col, adr, lat, "long" FROM caract) d GROUP BY num_acc)
SELECT c.num_acc, CAST(row_count AS BIGINT) AS row_count, CAST(versions AS BIGINT) AS versions
FROM c JOIN v ON c.num_acc = v.num_acc
