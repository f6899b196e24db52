-- The road accident census with labels in place of codes, and each accident's time.
SELECT incident_id,
    coalesce(states.label_text, id_entidad) AS state_label,
    coalesce(months.label_text, CAST(mes AS VARCHAR)) AS month_label,
    coalesce(days.label_text, id_dia) AS day_label,
    coalesce(hours.label_text, CAST(id_hora AS VARCHAR)) AS hour_label,
    coalesce(minutes.label_text, CAST(id_minuto AS VARCHAR)) AS minute_label,
    coalesce(ages.label_text, CAST(id_edad AS VARCHAR)) AS age_label,
    CASE
        WHEN anio BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12 AND regexp_full_match(id_dia, '[0-9]{1,2}')
            AND id_hora BETWEEN 0 AND 23 AND id_minuto BETWEEN 0 AND 59
        THEN TRY_CAST(concat(anio, '-', mes, '-', id_dia) AS DATE) + make_time(id_hora, id_minuto, 0)
    END AS occurred_at
FROM road_incidents
LEFT JOIN code_labels states ON states.field_name = 'id_entidad' AND states.code = id_entidad
LEFT JOIN code_labels months ON months.field_name = 'mes' AND months.code = CAST(mes AS VARCHAR)
LEFT JOIN code_labels days ON days.field_name = 'id_dia' AND days.code = id_dia
LEFT JOIN code_labels hours ON hours.field_name = 'id_hora' AND hours.code = CAST(id_hora AS VARCHAR)
LEFT JOIN code_labels minutes ON minutes.field_name = 'id_minuto' AND minutes.code = CAST(id_minuto AS VARCHAR)
LEFT JOIN code_labels ages ON ages.field_name = 'id_edad' AND ages.code = CAST(id_edad AS VARCHAR)
