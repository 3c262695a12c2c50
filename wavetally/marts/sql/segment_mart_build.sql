-- uses: raw_answers
SELECT *
FROM raw_answers
SEMI JOIN (
    FROM raw_answers
    WHERE response = 'Taiwan' AND question_index = if(responded_in = 2022, 'Q4', 'Q3')
) USING (responded_in, respondent_id)
