-- Accidents per stated month, weekday and hour, zeros included.
WITH ordinals AS (
    SELECT
        list_position(
            ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre', 'octubre',
             'noviembre', 'diciembre'],
            translate(lower(trim(mes, ' ')), 'áéíóú', 'aeiou')
        ) AS month_no,
        list_position(
            ['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo'],
            translate(lower(trim(coalesce(label_text, dia), ' ')), 'áéíóú', 'aeiou')
        ) AS weekday_no,
        TRY_CAST(regexp_extract(hora, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$', 1) AS INTEGER) AS hour_no
    FROM cyclist_accidents
    LEFT JOIN code_labels ON field_name = 'dia' AND code = dia
)
SELECT 'month' AS dimension, CAST(i AS INTEGER) AS ordinal, count(month_no) AS accidents
FROM range(1, 13) AS months(i) LEFT JOIN ordinals ON month_no = i GROUP BY i
UNION ALL
SELECT 'weekday', CAST(i AS INTEGER), count(weekday_no)
FROM range(1, 8) AS weekdays(i) LEFT JOIN ordinals ON weekday_no = i GROUP BY i
UNION ALL
SELECT 'hour', CAST(i AS INTEGER), count(hour_no)
FROM range(24) AS hours(i) LEFT JOIN ordinals ON hour_no = i GROUP BY i
