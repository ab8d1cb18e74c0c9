-- Unrounded shares of men and women among counted users.
WITH s AS (
  SELECT mois,
         CASE WHEN length(com_insee) >= 5 THEN com_insee WHEN starts_with(com_insee, '-') OR starts_with(com_insee, '+') THEN substr(com_insee, 1, 1) || lpad(substr(com_insee, 2), 4, '0') ELSE lpad(com_insee, 5, '0') END AS com_insee,
         CAST(TRY_CAST(trim(nbr_accidents) AS DECIMAL(38,10)) AS BIGINT) AS nbr_accidents,
         CAST(TRY_CAST(trim(nbr_vehicules) AS DECIMAL(38,10)) AS BIGINT) AS nbr_vehicules,
         CAST(TRY_CAST(trim(nb_hommes) AS DECIMAL(38,10)) AS BIGINT) AS nb_hommes,
         CAST(TRY_CAST(trim(nb_femmes) AS DECIMAL(38,10)) AS BIGINT) AS nb_femmes,
         TRY_CAST(trim(grav_moyenne) AS DOUBLE) AS grav_moyenne
  FROM summary_files
  WHERE regexp_matches(mois, '^[0-9]+$')
), b AS (
  SELECT CASE WHEN length(code) >= 5 THEN code WHEN starts_with(code, '-') OR starts_with(code, '+') THEN substr(code, 1, 1) || lpad(substr(code, 2), 4, '0') ELSE lpad(code, 5, '0') END AS com_insee, nom AS nom_commune FROM communes
), matched AS (
  SELECT s.mois, s.com_insee, b.nom_commune, s.nbr_accidents, s.nbr_vehicules,
         s.nb_hommes, s.nb_femmes, s.grav_moyenne
  FROM s JOIN b ON s.com_insee = b.com_insee
  WHERE s.nbr_accidents >= 1
)
SELECT mois, com_insee, nb_hommes, nb_femmes,
       CASE WHEN nb_hommes + nb_femmes <> 0 THEN 100.0 * nb_hommes / (nb_hommes + nb_femmes) END AS share_men,
       CASE WHEN nb_hommes + nb_femmes <> 0 THEN 100.0 * nb_femmes / (nb_hommes + nb_femmes) END AS share_women
FROM matched
