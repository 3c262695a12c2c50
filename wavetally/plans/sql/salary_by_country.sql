-- uses: paid_cohort
SELECT country, surveyed_in,
    count(*) AS respondent_count,
    median(salary_mean) AS salary_median,
    salary_median / nullif(max(annual_salary), 0) AS times_minimum_wage,
    salary_median / nullif(max(gdp_2023), 0) AS times_gdp,
    rank() OVER (PARTITION BY surveyed_in ORDER BY salary_median DESC)::INTEGER AS place
FROM paid_cohort
WHERE country IS NOT NULL
GROUP BY country, surveyed_in
