-- The harmonized answers just before the recode rules are applied.
-- uses: respondent_cells, respondent_ids, canonical_names
WITH named AS (
    SELECT id, surveyed_in, coalesce(col_eng, question_index) AS question, cell,
        surveyed_in = 2022 AND question = 'Q5' AND cell = 'Yes' AS is_student
    FROM respondent_cells
    JOIN respondent_ids USING (surveyed_in, respondent_id)
    LEFT JOIN canonical_names USING (surveyed_in, question_index)
    WHERE NOT is_token AND question_index NOT IN ('ELAPSED', 'DURATION')
)
SELECT id, surveyed_in,
    if(is_student, 'job_title', question) AS question_index,
    if(is_student, 'Student', cell) AS response
FROM named
