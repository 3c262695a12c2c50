-- uses: canonical_answers
WITH bases AS (
    SELECT question_index, surveyed_in, count(DISTINCT id) AS base
    FROM canonical_answers
    GROUP BY ALL
), shares AS (
    SELECT question_index, response, surveyed_in, count(id) AS respondent_count, base,
        respondent_count / base AS answer_share
    FROM (SELECT DISTINCT question_index, response FROM canonical_answers)
    JOIN bases USING (question_index)
    LEFT JOIN canonical_answers USING (question_index, response, surveyed_in)
    GROUP BY question_index, response, surveyed_in, base
)
SELECT *,
    lag(surveyed_in) OVER in_time AS previous_wave,
    answer_share - lag(answer_share) OVER in_time AS share_change
FROM shares
WINDOW in_time AS (PARTITION BY question_index, response ORDER BY surveyed_in)
