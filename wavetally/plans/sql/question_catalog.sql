-- uses: wave_headers
SELECT DISTINCT surveyed_in, question_index, question_type, question_description
FROM wave_headers
