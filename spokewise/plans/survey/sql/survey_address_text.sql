-- Origin address and interview site, without empty pieces and 'nan' fillers.
SELECT f1,
    coalesce(array_to_string(
        [w FOR w IN string_split(concat_ws(' ', p2_col, p2_ref1, p2_ref2), ' ') IF w NOT IN ('', 'nan')], ' '
    ), '') AS origin_address,
    coalesce(array_to_string(
        [w FOR w IN string_split(concat_ws(' ', calle_lev, calle_1, calle_2), ' ') IF w NOT IN ('', 'nan')], ' '
    ), '') AS interview_site
FROM cyclist_survey
