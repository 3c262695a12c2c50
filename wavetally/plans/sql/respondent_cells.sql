-- The respondents' non-null cells, with the code and place of their column.
-- uses: filled_cells, wave_headers
SELECT surveyed_in, respondent_id, column_no, question_index, cell, is_token
FROM filled_cells
JOIN wave_headers USING (surveyed_in, column_name)
WHERE respondent_id > 0
