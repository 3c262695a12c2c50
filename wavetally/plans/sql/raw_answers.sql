-- uses: respondent_cells
SELECT respondent_id, question_index, cell AS response, surveyed_in AS responded_in
FROM respondent_cells
WHERE NOT is_token
