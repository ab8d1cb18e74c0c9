-- Boundary features as padded code, name, geometry type and polygon list.
SELECT CASE WHEN length(code) >= 5 THEN code
            WHEN starts_with(code, '-') OR starts_with(code, '+') THEN substr(code, 1, 1) || lpad(substr(code, 2), 4, '0')
            ELSE lpad(code, 5, '0') END AS com_insee,
       nom AS nom_commune,
       geometry.type AS geom_type,
       CASE WHEN geometry.type = 'Polygon' THEN [TRY_CAST(geometry.coordinates AS DOUBLE[][][])]
            WHEN geometry.type = 'MultiPolygon' THEN TRY_CAST(geometry.coordinates AS DOUBLE[][][][]) END AS polygons
FROM communes
