-- uses: respondent_profile
WITH ranked AS (
    SELECT surveyed_in, job_title, question_index, response, count(*) AS answers,
        row_number() OVER (
            PARTITION BY surveyed_in, job_title, question_index ORDER BY count(*) DESC, response
        ) AS number
    FROM harmonized_answers
    JOIN respondent_profile USING (id, surveyed_in)
    WHERE job_title IS NOT NULL
    GROUP BY surveyed_in, job_title, question_index, response
)
SELECT surveyed_in, job_title, question_index,
    least(number, 10)::INTEGER AS place,
    if(number > 9, 'other', response) AS response,
    number > 9 AS is_other,
    sum(answers)::BIGINT AS answer_count,
    count(*) AS merged_count
FROM ranked
GROUP BY ALL
