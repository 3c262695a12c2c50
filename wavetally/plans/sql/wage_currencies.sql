SELECT coalesce(fix_value, ref_area_label) AS country, obs_year,
    if(isnan(obs_value), NULL, obs_value) AS obs_value,
    regexp_replace(
        list_filter(
            string_split(note_indicator_label, ' '),
            lambda piece: starts_with(piece, '(') AND length(piece) < 6
        )[1],
        '[()]', '', 'g'
    ) AS currency_unit
FROM wage_observations
LEFT JOIN country_fixes ON fix_kind = 'wage_name' AND country_name = ref_area_label
WHERE obs_year >= 2022 AND classif1_label = 'Currency: Local currency'
