-- Rows appended per raw table by one landing into empty tables.
SELECT 'vehicules' AS table_name, CAST(count(*) AS BIGINT) AS rows_landed FROM vehicules
UNION ALL
SELECT 'usagers' AS table_name, CAST(count(*) AS BIGINT) AS rows_landed FROM usagers
UNION ALL
SELECT 'lieux' AS table_name, CAST(count(*) AS BIGINT) AS rows_landed FROM lieux
UNION ALL
SELECT 'caract' AS table_name, CAST(count(*) AS BIGINT) AS rows_landed FROM caract
