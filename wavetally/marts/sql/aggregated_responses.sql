-- uses: question_catalog, raw_answers
SELECT surveyed_in,
    min([questions.question_index, question_type])[1] AS question_index,
    min([questions.question_index, question_type])[2] AS question_type,
    question_description, response, count(*) AS response_count
FROM question_catalog AS questions
JOIN raw_answers AS answers
    ON responded_in = surveyed_in AND answers.question_index = questions.question_index
GROUP BY surveyed_in, question_description, response
