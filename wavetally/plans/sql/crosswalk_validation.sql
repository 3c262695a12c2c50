-- uses: crosswalk_codes, raw_answers
WITH layouts AS (
    SELECT surveyed_in, question_index AS code, list(DISTINCT question_type[1]) AS initials
    FROM wave_headers
    GROUP BY ALL
), counts AS (
    SELECT responded_in AS surveyed_in, question_index AS code, count(*) AS answers
    FROM raw_answers
    GROUP BY ALL
)
SELECT col_eng, surveyed_in, code AS question_code,
    CASE
        WHEN code = '-' THEN 'not_asked'
        WHEN initials IS NULL THEN 'unknown_code'
        WHEN NOT wins THEN 'shadowed'
        WHEN initials != [entry_type] THEN 'type_mismatch'
        ELSE 'ok'
    END AS verdict,
    if(verdict IN ('ok', 'type_mismatch'), coalesce(answers, 0), 0) AS answer_count
FROM crosswalk_codes
LEFT JOIN layouts USING (surveyed_in, code)
LEFT JOIN counts USING (surveyed_in, code)
