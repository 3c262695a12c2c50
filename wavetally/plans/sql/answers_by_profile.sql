-- uses: canonical_answers, respondent_profile
WITH given AS (
    SELECT id, surveyed_in, trait, trait_value, question_index, response
    FROM canonical_answers
    JOIN (
        UNPIVOT respondent_profile
        ON job_title, coding_exp_years, age, gender, education, company_size
        INTO NAME trait VALUE trait_value
    ) USING (id, surveyed_in)
    WHERE question_type = 'M'
)
SELECT *, respondent_count / base AS answer_share
FROM (SELECT * EXCLUDE (id), count(*) AS respondent_count FROM given GROUP BY ALL)
NATURAL JOIN (SELECT * EXCLUDE (id, response), count(DISTINCT id) AS base FROM given GROUP BY ALL)
