-- Each station's nearest station of the other system, by measuring the distance to all of them.
WITH sites AS (
    SELECT *
    FROM (
        SELECT 'new' AS system_name, station_id AS site_id, lat, lon FROM stations
        UNION ALL SELECT 'old', old_id, latitud, longitud FROM stations_old
    )
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
),
distances AS (
    SELECT a.system_name, a.site_id, b.site_id AS other_id,
        2 * 6370 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) AS km
    FROM sites a
    JOIN sites b ON a.system_name <> b.system_name
),
closest AS (
    SELECT system_name, site_id, min({'km': km, 'other_id': other_id}) AS best FROM distances GROUP BY ALL
)
SELECT system_name, site_id, best.other_id AS nearest_id, round(best.km, 2) AS distance_km,
    CASE WHEN round(best.km, 2) <= 0.3 THEN 'kept' WHEN system_name = 'old' THEN 'lost' ELSE 'added' END AS status
FROM sites
LEFT JOIN closest USING (system_name, site_id)
