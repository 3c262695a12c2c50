-- uses: question_catalog, segment_mart_build, topic_codes
WITH counts AS (
    SELECT surveyed_in,
        min([questions.question_index, question_type])[1] AS question_index,
        min([questions.question_index, question_type])[2] AS question_type,
        response, count(*) AS response_count
    FROM question_catalog AS questions
    JOIN segment_mart_build AS answers
        ON responded_in = surveyed_in AND answers.question_index = questions.question_index
    GROUP BY surveyed_in, question_description, response
)
SELECT topic, surveyed_in,
    row_number() OVER (
        PARTITION BY topic, surveyed_in ORDER BY response_count, response, question_type
    )::INTEGER AS place,
    question_type, response, response_count
FROM counts
JOIN topic_codes USING (surveyed_in, question_index)
