-- uses: enriched_respondents
WITH judged AS (
    SELECT *,
        CASE
            WHEN salary_mean IS NULL THEN 'no_salary'
            WHEN salary_mean < (low_pct / 100) * annual_salary THEN 'too_low'
            WHEN salary_mean > (high_pct / 100) * annual_salary
                AND coalesce(coding_exp_years_mean, 0) < 3 THEN 'too_high'
            ELSE 'valid'
        END AS reason
    FROM (
        SELECT *, unnest([200, 250, 300]) AS high_pct
        FROM (SELECT *, unnest([80, 90, 100]) AS low_pct FROM enriched_respondents)
    )
)
SELECT low_pct, high_pct, surveyed_in,
    count(*) FILTER (reason = 'no_salary') AS no_salary_count,
    count(*) FILTER (reason = 'too_low') AS too_low_count,
    count(*) FILTER (reason = 'too_high') AS too_high_count,
    count(*) FILTER (reason = 'valid') AS valid_count,
    count(*) FILTER ((reason = 'valid') != (salary_group = 'correct_info')) AS changed_count
FROM judged
GROUP BY ALL
