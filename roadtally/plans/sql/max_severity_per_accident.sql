-- Largest severity code per accident by text order.
SELECT num_acc, max(grav) AS grav_max FROM usagers GROUP BY num_acc
