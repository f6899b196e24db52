-- Accident reports with their time, proper borough and repaired weekday and hospital.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(hora, '([01]?[0-9]|2[0-3]):[0-5][0-9]') THEN CAST(hora AS TIME) END AS clock
    FROM cyclist_accidents
)
SELECT id,
    if(b.label_text IS NULL, 'quarantined', 'clean') AS status,
    fecha_even + clock AS occurred_at,
    CAST(hour(clock) AS INTEGER) AS event_hour,
    b.label_text AS borough,
    coalesce(d.label_text, translate(dia, 'áéíóúüñÁÉÍÓÚÜÑ', 'aeiouunAEIOUUN')) AS weekday,
    coalesce(h.label_text, translate(timed.hospital, 'áéíóúüñÁÉÍÓÚÜÑ', 'aeiouunAEIOUUN')) AS hospital
FROM timed
LEFT JOIN code_labels b ON b.field_name = 'alcaldia' AND b.code = alcaldia
LEFT JOIN code_labels d ON d.field_name = 'dia' AND d.code = dia
LEFT JOIN code_labels h ON h.field_name = 'hospital' AND h.code = timed.hospital
