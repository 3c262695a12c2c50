-- uses: renamed_answers
SELECT id, surveyed_in, question_index, coalesce(clean_answer, response) AS response
FROM renamed_answers
LEFT JOIN answer_recodes ON question = question_index AND raw_answer = renamed_answers.response
