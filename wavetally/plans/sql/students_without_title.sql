-- uses: respondent_ids, raw_answers
SELECT id, respondent_id
FROM respondent_ids
JOIN wave_2022 USING (file_pos)
WHERE surveyed_in = 2022 AND q5 = 'Yes'
    AND respondent_id NOT IN (
        SELECT respondent_id
        FROM raw_answers
        JOIN question_crosswalk ON code_2022 = question_index
        WHERE responded_in = 2022 AND col_eng = 'job_title'
    )
