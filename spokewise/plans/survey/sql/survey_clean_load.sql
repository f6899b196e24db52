-- The analysed columns of each questionnaire, with labels in place of codes.
WITH book AS (
    SELECT map_from_entries(list((field_name || '=' || code, label_text))) AS labels FROM code_labels
),
forms AS (
    SELECT * REPLACE (
        if(isnan(p17_1), NULL, regexp_replace(CAST(p17_1 AS VARCHAR), '\.0$', '')) AS p17_1,
        if(isnan(p17_2), NULL, regexp_replace(CAST(p17_2 AS VARCHAR), '\.0$', '')) AS p17_2,
        if(isnan(p17_3), NULL, regexp_replace(CAST(p17_3 AS VARCHAR), '\.0$', '')) AS p17_3
    )
    FROM cyclist_survey
)
SELECT
    f1,
    coalesce(labels['munori=' || munori], CAST(munori AS VARCHAR)) AS munori,
    coalesce(labels['p1=' || p1], CAST(p1 AS VARCHAR)) AS p1,
    coalesce(labels['mundes=' || mundes], CAST(mundes AS VARCHAR)) AS mundes,
    coalesce(labels['p3=' || p3], CAST(p3 AS VARCHAR)) AS p3,
    coalesce(labels['p5=' || p5], CAST(p5 AS VARCHAR)) AS p5,
    coalesce(labels['p6=' || p6], CAST(p6 AS VARCHAR)) AS p6,
    if(p7_hr = 99, 0, p7_hr) AS p7_hr,
    if(p7_min = 99, 0, p7_min) AS p7_min,
    coalesce(labels['p14_1=' || p14_1], CAST(p14_1 AS VARCHAR)) AS p14_1,
    coalesce(labels['p14_2=' || p14_2], CAST(p14_2 AS VARCHAR)) AS p14_2,
    coalesce(labels['p14_3=' || p14_3], CAST(p14_3 AS VARCHAR)) AS p14_3,
    coalesce(labels['p14_4=' || p14_4], CAST(p14_4 AS VARCHAR)) AS p14_4,
    coalesce(labels['p15=' || p15], CAST(p15 AS VARCHAR)) AS p15,
    coalesce(labels['p16_1=' || p16_1], CAST(p16_1 AS VARCHAR)) AS p16_1,
    coalesce(labels['p16_2=' || p16_2], CAST(p16_2 AS VARCHAR)) AS p16_2,
    coalesce(labels['p16_3=' || p16_3], CAST(p16_3 AS VARCHAR)) AS p16_3,
    coalesce(labels['p16_4=' || p16_4], CAST(p16_4 AS VARCHAR)) AS p16_4,
    coalesce(labels['p16_5=' || p16_5], CAST(p16_5 AS VARCHAR)) AS p16_5,
    coalesce(labels['p16_6=' || p16_6], CAST(p16_6 AS VARCHAR)) AS p16_6,
    coalesce(labels['p16_7=' || p16_7], CAST(p16_7 AS VARCHAR)) AS p16_7,
    coalesce(labels['p16_8=' || p16_8], CAST(p16_8 AS VARCHAR)) AS p16_8,
    coalesce(labels['p17=' || p17], CAST(p17 AS VARCHAR)) AS p17,
    coalesce(labels['p17_1=' || p17_1], CAST(p17_1 AS VARCHAR)) AS p17_1,
    coalesce(labels['p17_2=' || p17_2], CAST(p17_2 AS VARCHAR)) AS p17_2,
    coalesce(labels['p17_3=' || p17_3], CAST(p17_3 AS VARCHAR)) AS p17_3,
    coalesce(labels['p20=' || p20], CAST(p20 AS VARCHAR)) AS p20,
    coalesce(labels['p21_nivel=' || p21_nivel], CAST(p21_nivel AS VARCHAR)) AS p21_nivel,
    p22,
    p23,
    coalesce(labels['p23_1=' || p23_1], CAST(p23_1 AS VARCHAR)) AS p23_1,
    coalesce(labels['p24=' || p24], CAST(p24 AS VARCHAR)) AS p24,
    coalesce(labels['p24_1=' || p24_1], CAST(p24_1 AS VARCHAR)) AS p24_1,
    coalesce(labels['p27=' || p27], CAST(p27 AS VARCHAR)) AS p27
FROM forms, book
