-- uses: wave_headers, raw_answers
WITH topics AS (
    SELECT a.surveyed_in, a.question_index AS use_code, b.question_index AS plan_code,
        min(later.question_index) AS next_code
    FROM wave_headers AS a
    JOIN wave_headers AS b ON b.surveyed_in = a.surveyed_in
        AND a.question_index[-1] = 'A' AND b.question_index = a.question_index[:-2] || 'B'
    LEFT JOIN wave_headers AS later ON later.surveyed_in = a.surveyed_in + 1
        AND later.question_description = nullif(a.question_description, '')
    GROUP BY ALL
), given AS (
    SELECT DISTINCT surveyed_in, use_code, next_code, respondent_id, response,
        CASE WHEN responded_in > surveyed_in THEN 'next'
            WHEN question_index = use_code THEN 'use' ELSE 'plan' END AS asked
    FROM topics
    JOIN raw_answers ON responded_in = surveyed_in AND question_index IN (use_code, plan_code)
        OR responded_in = surveyed_in + 1 AND question_index = next_code
), bases AS (
    SELECT surveyed_in, use_code,
        nullif(count(DISTINCT respondent_id) FILTER (asked = 'use'), 0) AS use_base,
        nullif(count(DISTINCT respondent_id) FILTER (asked = 'plan'), 0) AS plan_base,
        nullif(count(DISTINCT respondent_id) FILTER (asked = 'next'), 0) AS next_base
    FROM given
    GROUP BY ALL
)
SELECT surveyed_in, use_code, response,
    count(*) FILTER (asked = 'use') AS user_count,
    count(*) FILTER (asked = 'plan') AS planner_count,
    user_count / max(use_base) AS use_share,
    planner_count / max(plan_base) AS plan_share,
    next_code,
    count(*) FILTER (asked = 'next') / max(next_base) AS next_use_share
FROM given
JOIN bases USING (surveyed_in, use_code)
GROUP BY surveyed_in, use_code, response, next_code
HAVING user_count + planner_count > 0
