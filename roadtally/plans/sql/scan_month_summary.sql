-- Published month '01' as typed rows.
SELECT mois,
         CASE WHEN length(com_insee) >= 5 THEN com_insee WHEN starts_with(com_insee, '-') OR starts_with(com_insee, '+') THEN substr(com_insee, 1, 1) || lpad(substr(com_insee, 2), 4, '0') ELSE lpad(com_insee, 5, '0') END AS com_insee,
         CAST(TRY_CAST(trim(nbr_accidents) AS DECIMAL(38,10)) AS BIGINT) AS nbr_accidents,
         CAST(TRY_CAST(trim(nbr_vehicules) AS DECIMAL(38,10)) AS BIGINT) AS nbr_vehicules,
         CAST(TRY_CAST(trim(nb_hommes) AS DECIMAL(38,10)) AS BIGINT) AS nb_hommes,
         CAST(TRY_CAST(trim(nb_femmes) AS DECIMAL(38,10)) AS BIGINT) AS nb_femmes,
         TRY_CAST(trim(grav_moyenne) AS DOUBLE) AS grav_moyenne
  FROM summary_files
WHERE mois = '01'
