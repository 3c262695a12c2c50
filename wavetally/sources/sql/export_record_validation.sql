-- uses: record_fields
WITH header AS (SELECT len(fields) AS width FROM record_fields WHERE record_no = 1)
SELECT file_pos,
    CASE
        WHEN text = '' THEN 'empty'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) > (FROM header) THEN 'too_many_fields'
        WHEN len(fields) < (FROM header) THEN 'short'
        ELSE 'ok'
    END AS verdict,
    len(fields)::INTEGER AS field_count
FROM record_fields
WHERE record_no > 2
