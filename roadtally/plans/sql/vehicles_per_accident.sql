-- Vehicle rows per accident number.
SELECT num_acc, CAST(count(*) AS BIGINT) AS veh_count FROM vehicules GROUP BY num_acc
