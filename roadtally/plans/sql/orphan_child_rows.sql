-- Child rows whose accident number matches no accident row.
SELECT source, num_acc, CAST(count(*) AS BIGINT) AS orphan_rows FROM (
  SELECT 'vehicules' AS source, num_acc FROM vehicules
  UNION ALL SELECT 'usagers', num_acc FROM usagers) k
WHERE num_acc IS NULL OR num_acc NOT IN (SELECT num_acc FROM caract WHERE num_acc IS NOT NULL)
GROUP BY source, num_acc
