-- uses: respondent_profile, language_skill_matrix
SELECT surveyed_in, job_title,
    count(*) AS respondent_count,
    sum(python_sql_group)::BIGINT AS python_sql_count,
    sum(r_sql_group)::BIGINT AS r_sql_count,
    sum(python_r_sql_group)::BIGINT AS python_r_sql_count,
    avg(lang_count) AS lang_count_mean
FROM respondent_profile
JOIN language_skill_matrix USING (id, surveyed_in)
WHERE job_title IS NOT NULL
GROUP BY ALL
