-- uses: salary_flags, language_skill_matrix
SELECT respondent_profile.*, salary_group, lang_count, salary_scale.salary_mean, salary_rank,
    coding_exp_years_mean, exp_rank, area, gdp_2023, gdp_group, annual_salary
FROM respondent_profile
JOIN salary_flags USING (id)
JOIN language_skill_matrix USING (id)
LEFT JOIN salary_scale USING (salary)
LEFT JOIN experience_scale USING (coding_exp_years)
LEFT JOIN country_gdp USING (country)
