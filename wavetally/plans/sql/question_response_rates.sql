-- uses: respondent_cells, respondent_ids
WITH questions AS (
    SELECT surveyed_in, question_index,
        row_number() OVER (PARTITION BY surveyed_in ORDER BY min(column_no))::INTEGER AS question_no
    FROM wave_headers
    WHERE question_index NOT IN ('ELAPSED', 'DURATION')
    GROUP BY surveyed_in, question_index
), given AS (
    SELECT *, max(question_no) OVER (PARTITION BY surveyed_in, respondent_id) AS last_no
    FROM respondent_cells
    JOIN questions USING (surveyed_in, question_index)
    WHERE NOT is_token
), counted AS (
    SELECT surveyed_in, question_index, question_no,
        coalesce(max(people), 0) AS base,
        count(DISTINCT respondent_id) AS answered_count,
        answered_count / nullif(base, 0) AS response_rate,
        count(cell) / nullif(answered_count, 0) AS mean_ticks,
        count(DISTINCT respondent_id) FILTER (last_no = question_no) AS stopped_count
    FROM questions
    LEFT JOIN given USING (surveyed_in, question_index, question_no)
    NATURAL LEFT JOIN (SELECT surveyed_in, count(*) AS people FROM respondent_ids GROUP BY ALL)
    GROUP BY surveyed_in, question_index, question_no
)
SELECT *,
    sum(stopped_count) OVER (PARTITION BY surveyed_in ORDER BY question_no DESC)::BIGINT
        AS reached_count
FROM counted
