-- Each located accident's nearest station, by measuring the distance to every station.
WITH points AS (
    SELECT id, coordena_1 AS lat, coordenada AS lon
    FROM cyclist_accidents
    WHERE abs(coordena_1) <= 90 AND abs(coordenada) <= 180 AND coordenada <> 0
),
distances AS (
    SELECT a.id, b.station_id,
        2 * 6370 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) AS km
    FROM points a, stations b
    WHERE abs(b.lat) <= 90 AND abs(b.lon) <= 180 AND b.lon <> 0
),
closest AS (
    SELECT id, min({'km': km, 'station_id': station_id}) AS best FROM distances GROUP BY id
)
SELECT id, best.station_id AS station_id, round(best.km, 2) AS distance_km
FROM points
LEFT JOIN closest USING (id)
