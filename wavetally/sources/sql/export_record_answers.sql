-- uses: export_record_validation
WITH header AS (
    SELECT generate_subscripts(fields, 1) AS place, string_split(unnest(fields), '_') AS pieces
    FROM record_fields
    WHERE record_no = 1
), accepted AS (
    SELECT row_number() OVER (ORDER BY file_pos) AS respondent_id, fields
    FROM record_fields
    JOIN export_record_validation USING (file_pos)
    WHERE verdict IN ('ok', 'short')
)
SELECT respondent_id, place::INTEGER AS column_no,
    pieces[1] || if(regexp_full_match(pieces[2], '[A-Z]'), pieces[2], '') AS question_index,
    if(len(pieces) = 1, 'Single Choice', 'Multiple selection') AS question_type,
    response
FROM (
    SELECT respondent_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS response
    FROM accepted
)
JOIN header USING (place)
WHERE response NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)
