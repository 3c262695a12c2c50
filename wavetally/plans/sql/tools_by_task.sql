-- uses: harmonized_answers
WITH given AS (
    SELECT DISTINCT id, surveyed_in, tasks.response AS task, tools.question_index, tools.response
    FROM harmonized_answers AS tasks
    JOIN harmonized_answers AS tools USING (id, surveyed_in)
    WHERE tasks.question_index = 'job_role'
        AND tools.question_index IN ('prog_lang', 'ml_framework', 'ml_algo')
)
SELECT *, respondent_count / base AS answer_share
FROM (SELECT * EXCLUDE (id), count(*) AS respondent_count FROM given GROUP BY ALL)
NATURAL JOIN (SELECT * EXCLUDE (id, response), count(DISTINCT id) AS base FROM given GROUP BY ALL)
