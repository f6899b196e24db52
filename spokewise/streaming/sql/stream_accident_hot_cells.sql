-- Accidents per map cell in the four-week windows that start every Monday.
SELECT CAST(date_trunc('week', fecha_even) AS DATE) - days_back AS window_start,
    CAST(floor(coordenada * 256) AS BIGINT) AS cell_x, CAST(floor(coordena_1 * 256) AS BIGINT) AS cell_y,
    count(*) AS accidents
FROM cyclist_accidents, unnest([0, 7, 14, 21]) AS windows(days_back)
WHERE fecha_even IS NOT NULL AND abs(coordena_1) <= 90 AND abs(coordenada) <= 180 AND coordenada <> 0
GROUP BY ALL
