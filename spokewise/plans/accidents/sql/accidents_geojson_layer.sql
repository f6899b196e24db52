-- The located accidents, as they must come back from their GeoJSON files.
SELECT id, fecha_even, label_text AS borough, tipo_de_ev, coordena_1 AS lat, coordenada AS lon
FROM cyclist_accidents
LEFT JOIN code_labels ON field_name = 'alcaldia' AND code = alcaldia
WHERE abs(coordena_1) <= 90 AND abs(coordenada) <= 180 AND coordenada <> 0
