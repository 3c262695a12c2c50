-- uses: respondent_profile, salary_scale, experience_scale, country_wages
SELECT id, surveyed_in, salary_mean, annual_salary,
    CASE
        WHEN salary_mean IS NULL THEN 'no_salary'
        WHEN salary_mean < 0.9::DOUBLE * annual_salary THEN 'too_low'
        WHEN salary_mean > 2.5::DOUBLE * annual_salary AND coalesce(coding_exp_years_mean, 0) < 3
            THEN 'too_high_for_junior'
        ELSE 'valid'
    END AS reason,
    if(reason = 'valid', 'correct_info', 'wrong_info') AS salary_group
FROM respondent_profile
LEFT JOIN salary_scale USING (salary)
LEFT JOIN experience_scale USING (coding_exp_years)
LEFT JOIN country_wages USING (country)
