-- uses: paid_cohort
SELECT gdp_group, trait, trait_value,
    count(*) AS respondent_count,
    quantile_cont(salary_mean, 0.25) AS salary_q1,
    quantile_cont(salary_mean, 0.5) AS salary_median,
    quantile_cont(salary_mean, 0.75) AS salary_q3
FROM (
    UNPIVOT paid_cohort ON age, gender, education, job_title, company_size
    INTO NAME trait VALUE trait_value
)
WHERE gdp_group IS NOT NULL
GROUP BY ALL
