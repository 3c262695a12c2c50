-- uses: aggregated_responses, topic_codes
SELECT topic, surveyed_in,
    row_number() OVER (
        PARTITION BY topic, surveyed_in ORDER BY response_count, response, question_type
    )::INTEGER AS place,
    question_type, response, response_count
FROM aggregated_responses
JOIN topic_codes USING (surveyed_in, question_index)
