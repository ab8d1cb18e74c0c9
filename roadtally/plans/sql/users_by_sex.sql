-- Road-user rows per accident and sex code.
SELECT num_acc, sexe, CAST(count(*) AS BIGINT) AS n_users FROM usagers GROUP BY num_acc, sexe
