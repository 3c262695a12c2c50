-- uses: enriched_respondents
SELECT
    CASE question_index
        WHEN 'industry' THEN 'work'
        WHEN 'first_started_helpful' THEN 'resources'
        ELSE entries.category
    END AS category,
    display_name, question_index, surveyed_in, response,
    if(length(response) <= 12, response, response[:10] || '...') AS short_label,
    count(*) AS answer_count
FROM harmonized_answers
JOIN enriched_respondents USING (id, surveyed_in)
JOIN question_crosswalk AS entries ON col_eng = question_index
WHERE job_title_group = 'Data-related'
    AND NOT (question_index = 'salary' AND salary_group = 'wrong_info')
GROUP BY ALL
