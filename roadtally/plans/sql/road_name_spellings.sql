-- Similar road names of a commune, every pair of names being compared.
WITH places AS (
  SELECT DISTINCT num_acc,
         CASE WHEN starts_with(c, '75') THEN '75056'
              WHEN starts_with(c, '69') AND c <> '69000' THEN '69123'
              WHEN starts_with(c, '13') AND c <> '13000' THEN '13055'
              WHEN length(c) >= 5 THEN c
              WHEN starts_with(c, '-') OR starts_with(c, '+') THEN substr(c, 1, 1) || lpad(substr(c, 2), 4, '0')
              ELSE lpad(c, 5, '0') END AS com_insee
  FROM (SELECT num_acc, substr(com, 1, 5) AS c FROM caract WHERE com IS NOT NULL)
), named AS (
  SELECT com_insee, name, count(DISTINCT num_acc) AS n
  FROM (SELECT num_acc, trim(regexp_replace(upper(voie), '\s+', ' ', 'g')) AS name FROM lieux)
  JOIN places USING (num_acc) WHERE name <> '' GROUP BY com_insee, name
), cut AS (
  SELECT *, regexp_replace(name, '[^0-9]', '', 'g') AS digits, ' ' || replace(name, ' ', '') || ' ' AS padded FROM named
), runs AS (
  SELECT *, list_distinct(list_transform(range(1, length(padded) - 1), lambda i: padded[i:i + 2])) AS runs FROM cut
), pairs AS (
  SELECT a.com_insee, a.name, b.name AS other_name, len(list_intersect(a.runs, b.runs)) AS shared,
         len(a.runs) + len(b.runs) AS total, a.n AS nbr_accidents, b.n AS other_nbr_accidents
  FROM runs a JOIN runs b ON a.com_insee = b.com_insee AND a.digits = b.digits AND a.name < b.name
)
SELECT com_insee, name, other_name, shared / (total - shared) AS similarity, nbr_accidents, other_nbr_accidents
FROM pairs WHERE shared / (total - shared) >= 0.6
