-- Per raw table and column: rows, NULL cells after landing, token cells.
SELECT 'caract' AS table_name, 'num_acc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "num_acc" IS NULL OR "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'jour' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "jour" IS NULL OR "jour" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "jour" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'mois' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "mois" IS NULL OR "mois" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "mois" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'an' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "an" IS NULL OR "an" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "an" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'hrmn' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "hrmn" IS NULL OR "hrmn" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "hrmn" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'lum' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "lum" IS NULL OR "lum" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "lum" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'dep' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "dep" IS NULL OR "dep" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "dep" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'com' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "com" IS NULL OR "com" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "com" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'agg' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "agg" IS NULL OR "agg" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "agg" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'int' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "int" IS NULL OR "int" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "int" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'atm' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "atm" IS NULL OR "atm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "atm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'col' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "col" IS NULL OR "col" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "col" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'adr' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "adr" IS NULL OR "adr" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "adr" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'lat' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "lat" IS NULL OR "lat" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "lat" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'caract' AS table_name, 'long' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "long" IS NULL OR "long" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "long" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM caract
UNION ALL
SELECT 'vehicules' AS table_name, 'num_acc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "num_acc" IS NULL OR "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'id_vehicule' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "id_vehicule" IS NULL OR "id_vehicule" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "id_vehicule" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'num_veh' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "num_veh" IS NULL OR "num_veh" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "num_veh" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'senc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "senc" IS NULL OR "senc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "senc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'catv' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "catv" IS NULL OR "catv" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "catv" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'obs' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "obs" IS NULL OR "obs" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "obs" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'obsm' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "obsm" IS NULL OR "obsm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "obsm" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'choc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "choc" IS NULL OR "choc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "choc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'manv' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "manv" IS NULL OR "manv" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "manv" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'motor' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "motor" IS NULL OR "motor" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "motor" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'vehicules' AS table_name, 'occutc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "occutc" IS NULL OR "occutc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "occutc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM vehicules
UNION ALL
SELECT 'usagers' AS table_name, 'num_acc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "num_acc" IS NULL OR "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'id_usager' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "id_usager" IS NULL OR "id_usager" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "id_usager" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'id_vehicule' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "id_vehicule" IS NULL OR "id_vehicule" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "id_vehicule" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'num_veh' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "num_veh" IS NULL OR "num_veh" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "num_veh" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'place' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "place" IS NULL OR "place" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "place" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'catu' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "catu" IS NULL OR "catu" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "catu" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'grav' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "grav" IS NULL OR "grav" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "grav" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'sexe' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "sexe" IS NULL OR "sexe" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "sexe" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'an_nais' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "an_nais" IS NULL OR "an_nais" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "an_nais" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'trajet' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "trajet" IS NULL OR "trajet" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "trajet" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'secu1' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "secu1" IS NULL OR "secu1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "secu1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'secu2' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "secu2" IS NULL OR "secu2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "secu2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'secu3' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "secu3" IS NULL OR "secu3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "secu3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'locp' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "locp" IS NULL OR "locp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "locp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'actp' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "actp" IS NULL OR "actp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "actp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'usagers' AS table_name, 'etatp' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "etatp" IS NULL OR "etatp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "etatp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM usagers
UNION ALL
SELECT 'lieux' AS table_name, 'num_acc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "num_acc" IS NULL OR "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "num_acc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'catr' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "catr" IS NULL OR "catr" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "catr" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'voie' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "voie" IS NULL OR "voie" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "voie" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'v1' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "v1" IS NULL OR "v1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "v1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'v2' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "v2" IS NULL OR "v2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "v2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'circ' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "circ" IS NULL OR "circ" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "circ" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'nbv' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "nbv" IS NULL OR "nbv" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "nbv" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'vosp' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "vosp" IS NULL OR "vosp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "vosp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'prof' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "prof" IS NULL OR "prof" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "prof" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'pr' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "pr" IS NULL OR "pr" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "pr" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'pr1' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "pr1" IS NULL OR "pr1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "pr1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'plan' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "plan" IS NULL OR "plan" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "plan" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'lartpc' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "lartpc" IS NULL OR "lartpc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "lartpc" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'larrout' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "larrout" IS NULL OR "larrout" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "larrout" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'surf' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "surf" IS NULL OR "surf" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "surf" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'infra' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "infra" IS NULL OR "infra" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "infra" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'situ' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "situ" IS NULL OR "situ" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "situ" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
UNION ALL
SELECT 'lieux' AS table_name, 'vma' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "vma" IS NULL OR "vma" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS null_cells, CAST(count(*) FILTER (WHERE "vma" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_cells FROM lieux
