-- uses: paid_cohort, tool_answers
WITH people AS (
    SELECT id, gdp_group, question_index, salary_mean, list(response) AS chosen
    FROM paid_cohort
    JOIN tool_answers USING (id)
    WHERE gdp_group IS NOT NULL
    GROUP BY ALL
), options AS (
    SELECT DISTINCT gdp_group, question_index, unnest(chosen) AS response FROM people
)
SELECT gdp_group, question_index, response,
    count(*) FILTER (list_contains(chosen, response)) AS user_count,
    count(*) - user_count AS other_count,
    median(salary_mean) FILTER (list_contains(chosen, response)) AS user_median,
    median(salary_mean) FILTER (NOT list_contains(chosen, response)) AS other_median,
    user_median - other_median AS median_gap
FROM options
JOIN people USING (gdp_group, question_index)
GROUP BY gdp_group, question_index, response
