-- uses: paid_cohort
SELECT (3 - bit_count(grouping(surveyed_in, area, country)))::INTEGER AS depth,
    surveyed_in, area, country,
    count(*) AS respondent_count,
    count(*) FILTER (job_title_group = 'Data-related') AS cohort_size,
    count(paid) AS valid_salary_size,
    median(paid) AS salary_median
FROM enriched_respondents
LEFT JOIN (SELECT id, salary_mean AS paid FROM paid_cohort) USING (id)
GROUP BY ROLLUP (surveyed_in, area, country)
HAVING count(*) > 0
