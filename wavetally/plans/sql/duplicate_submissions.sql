-- uses: respondent_cells
WITH forms AS (
    SELECT surveyed_in, respondent_id, list([column_no::VARCHAR, cell] ORDER BY column_no) AS form
    FROM respondent_cells
    WHERE NOT is_token
    GROUP BY surveyed_in, respondent_id
    HAVING bool_or(question_index NOT IN ('ELAPSED', 'DURATION'))
)
SELECT surveyed_in, respondent_id,
    min(respondent_id) OVER copies AS first_respondent_id,
    count(*) OVER copies AS group_size
FROM forms
WINDOW copies AS (PARTITION BY surveyed_in, form)
QUALIFY respondent_id > first_respondent_id
