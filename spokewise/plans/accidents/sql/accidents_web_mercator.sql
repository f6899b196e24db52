-- Accident positions in Web Mercator metres.
SELECT id,
    CASE WHEN projectable THEN round(6378137 * radians(coordenada), 3) END AS x,
    CASE WHEN projectable THEN round(6378137 * ln(tan(pi() / 4 + radians(coordena_1) / 2)), 3) + 0 END AS y
FROM (SELECT *, abs(coordena_1) < 90 AND abs(coordenada) <= 180 AS projectable FROM cyclist_accidents)
