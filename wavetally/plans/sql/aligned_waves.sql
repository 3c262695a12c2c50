-- uses: respondent_cells, respondent_ids, canonical_names
WITH asked AS (
    SELECT DISTINCT surveyed_in, col_eng
    FROM wave_headers
    JOIN canonical_names USING (surveyed_in, question_index)
), given AS (
    SELECT surveyed_in, respondent_id, col_eng, list(cell ORDER BY column_no) AS cells
    FROM respondent_cells
    JOIN canonical_names USING (surveyed_in, question_index)
    WHERE NOT is_token
    GROUP BY ALL
), lists AS (
    SELECT id, surveyed_in, col_eng, coalesce(cells, []) AS cells
    FROM respondent_ids
    LEFT JOIN asked USING (surveyed_in)
    LEFT JOIN given USING (surveyed_in, respondent_id, col_eng)
)
SELECT id, surveyed_in,
    max(cells[1]) FILTER (col_eng = 'age') AS age,
    max(cells[1]) FILTER (col_eng = 'gender') AS gender,
    max(cells[1]) FILTER (col_eng = 'country') AS country,
    max(cells[1]) FILTER (col_eng = 'education') AS education,
    max(cells[1]) FILTER (col_eng = 'salary') AS salary,
    max(cells[1]) FILTER (col_eng = 'job_title') AS job_title,
    max(cells[1]) FILTER (col_eng = 'company_size') AS company_size,
    max(cells[1]) FILTER (col_eng = 'ds_team_size') AS ds_team_size,
    max(cells[1]) FILTER (col_eng = 'company_uses_ml') AS company_uses_ml,
    max(cells[1]) FILTER (col_eng = 'coding_exp_years') AS coding_exp_years,
    max(cells[1]) FILTER (col_eng = 'ml_exp') AS ml_exp,
    max(cells[1]) FILTER (col_eng = 'tup_usage_count') AS tup_usage_count,
    max(cells[1]) FILTER (col_eng = 'industry') AS industry,
    max(cells) FILTER (col_eng = 'job_role') AS job_role,
    max(cells) FILTER (col_eng = 'prog_lang') AS prog_lang,
    max(cells) FILTER (col_eng = 'ide_tool') AS ide_tool,
    max(cells) FILTER (col_eng = 'visualization') AS visualization,
    max(cells) FILTER (col_eng = 'ml_framework') AS ml_framework,
    max(cells) FILTER (col_eng = 'ml_algo') AS ml_algo,
    max(cells) FILTER (col_eng = 'cv_tech') AS cv_tech,
    max(cells) FILTER (col_eng = 'nlp_tech') AS nlp_tech,
    max(cells) FILTER (col_eng = 'fav_ds_media') AS fav_ds_media,
    max(cells) FILTER (col_eng = 'ds_course') AS ds_course,
    max(cells) FILTER (col_eng = 'first_started_helpful') AS first_started_helpful
FROM lists
GROUP BY id, surveyed_in
