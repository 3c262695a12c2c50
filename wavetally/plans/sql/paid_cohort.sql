-- uses: enriched_respondents
SELECT *
FROM enriched_respondents
WHERE job_title_group = 'Data-related' AND salary_group = 'correct_info'
