-- Stations of both systems per map cell, at four zoom levels.
WITH sites AS (
    SELECT *
    FROM (
        SELECT 'new' AS system_name, station_id AS site_id, lat, lon FROM stations
        UNION ALL SELECT 'old', old_id, latitud, longitud FROM stations_old
    )
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
)
SELECT system_name, cells_per_degree,
    CAST(floor(lon * cells_per_degree) AS BIGINT) AS cell_x, CAST(floor(lat * cells_per_degree) AS BIGINT) AS cell_y,
    count(*) AS markers, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM sites, unnest([16, 64, 256, 1024]) AS levels(cells_per_degree)
GROUP BY ALL
