-- Accidents, bikeways and interviewed riders of each borough.
WITH reports AS (
    SELECT label_text, total_occi
    FROM cyclist_accidents
    JOIN code_labels ON field_name = 'alcaldia' AND code = alcaldia
),
profile AS (
    SELECT nomgeo AS borough,
        (SELECT count(*) FROM reports WHERE label_text = nomgeo) AS accidents,
        (SELECT CAST(coalesce(sum(total_occi), 0) AS BIGINT) FROM reports WHERE label_text = nomgeo) AS deaths,
        (SELECT count(*) FROM bikeways WHERE alcaldia = nomgeo) AS segments,
        (SELECT coalesce(sum(long_km), 0) FROM bikeways WHERE alcaldia = nomgeo AND isfinite(long_km)) AS bikeway_km,
        (SELECT count(*) FROM cyclist_survey WHERE munori = cvegeo) AS survey_rides
    FROM boroughs
)
SELECT *,
    CASE WHEN bikeway_km > 0 THEN accidents / bikeway_km END AS accidents_per_km,
    CASE WHEN survey_rides > 0 THEN 100 * accidents / survey_rides END AS accidents_per_100_rides
FROM profile
