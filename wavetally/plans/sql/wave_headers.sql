-- uses: filled_cells
WITH layouts AS (
    (SELECT 2020 AS surveyed_in, json_keys(to_json(w)) AS names FROM (FROM wave_2020 LIMIT 1) AS w)
    UNION ALL (SELECT 2021, json_keys(to_json(w)) FROM (FROM wave_2021 LIMIT 1) AS w)
    UNION ALL (SELECT 2022, json_keys(to_json(w)) FROM (FROM wave_2022 LIMIT 1) AS w)
), listed AS (
    SELECT surveyed_in, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM layouts
), answer_columns AS (
    SELECT *,
        row_number() OVER (PARTITION BY surveyed_in ORDER BY place)::INTEGER AS column_no,
        string_split(upper(column_name), '_') AS pieces
    FROM listed
    WHERE column_name != 'file_pos'
)
SELECT surveyed_in, column_no, column_name,
    coalesce(cell, '') AS header_text,
    pieces[1] || if(regexp_full_match(pieces[2], '[A-Z]'), pieces[2], '') AS question_index,
    if(len(pieces) = 1, 'Single Choice', 'Multiple selection') AS question_type,
    split_part(header_text, ' - ', 1) AS question_description
FROM answer_columns
LEFT JOIN (FROM filled_cells WHERE respondent_id = 0) USING (surveyed_in, column_name)
