-- uses: cohort_answer_counts, cohort_sizes
WITH spans AS (
    SELECT category, display_name, question_index,
        count(DISTINCT surveyed_in) > 1 AS several, min(surveyed_in)::VARCHAR AS first_wave
    FROM cohort_answer_counts
    GROUP BY ALL
), ranked AS (
    SELECT question_index, wave_label, response, short_label, sum(answer_count) AS answers,
        row_number() OVER (
            PARTITION BY question_index, wave_label ORDER BY sum(answer_count) DESC, response
        ) AS number
    FROM (SELECT *, unnest([surveyed_in::VARCHAR, 'all']) AS wave_label FROM cohort_answer_counts)
    GROUP BY question_index, wave_label, response, short_label
), merged AS (
    SELECT category, display_name, question_index, wave_label,
        least(number, 10)::INTEGER AS place,
        if(number > 9, 'other', response) AS response,
        if(number > 9, 'other', short_label) AS short_label,
        sum(answers)::BIGINT AS answer_count,
        if(several, wave_label, first_wave) AS base_label
    FROM ranked
    JOIN spans USING (question_index)
    WHERE number <= 9 OR (several AND wave_label = 'all')
    GROUP BY ALL
)
SELECT merged.* EXCLUDE (base_label),
    if(question_index = 'salary', valid_salary_size, cohort_size) AS base,
    round_even((answer_count / base) * 100 * 100, 0) / 100 AS count_pct,
    printf('%d人 (%.1f %%)', answer_count, count_pct) AS caption
FROM merged
JOIN cohort_sizes ON cohort_sizes.wave_label = base_label
