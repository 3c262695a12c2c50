-- uses: enriched_respondents
SELECT wave_label,
    count(id) AS profile_count,
    count(*) FILTER (job_title_group = 'Data-related') AS cohort_size,
    count(*) FILTER (job_title_group = 'Data-related' AND salary_group = 'correct_info')
        AS valid_salary_size
FROM (SELECT unnest(['2020', '2021', '2022', 'all']) AS wave_label)
LEFT JOIN (
    SELECT *, unnest([surveyed_in::VARCHAR, 'all']) AS wave_label FROM enriched_respondents
) USING (wave_label)
GROUP BY wave_label
