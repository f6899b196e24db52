-- Statistics of the straight-line trip length per region of origin.
WITH placed AS (
    SELECT * FROM stations WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lon <> 0
),
measured AS (
    SELECT DISTINCT trip_id, a.region_id,
        round(2 * 6370 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))), 2) AS km
    FROM bike_trips
    JOIN placed a ON a.station_id = origin_id
    JOIN placed b ON b.station_id = dest_id
    WHERE a.region_id IS NOT NULL
)
SELECT region_id, count(*) AS trips, avg(km) AS mean_km, stddev_samp(km) AS std_km, min(km) AS min_km,
    quantile_cont(km, 0.25) AS q1_km, quantile_cont(km, 0.5) AS median_km, quantile_cont(km, 0.75) AS q3_km,
    max(km) AS max_km
FROM measured
GROUP BY region_id
