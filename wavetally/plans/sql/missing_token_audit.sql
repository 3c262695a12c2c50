-- uses: respondent_cells
SELECT surveyed_in, question_index, cell AS token,
    count(*) AS cell_count,
    count(DISTINCT respondent_id) AS respondent_count,
    count(DISTINCT respondent_id) FILTER (is_silent) AS silenced_count
FROM (
    SELECT *,
        bool_and(is_token) OVER (PARTITION BY surveyed_in, respondent_id, question_index)
            AS is_silent
    FROM respondent_cells
)
WHERE is_token
GROUP BY ALL
