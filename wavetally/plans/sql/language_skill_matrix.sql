-- uses: harmonized_answers
WITH listed AS (
    SELECT id, surveyed_in,
        coalesce(list_sort(list(DISTINCT response) FILTER (question_index = 'prog_lang')), [])
            AS languages
    FROM harmonized_answers
    GROUP BY id, surveyed_in
)
SELECT *,
    len(languages)::INTEGER AS lang_count,
    list_contains(languages, 'Python')::INTEGER AS has_python,
    list_contains(languages, 'R')::INTEGER AS has_r,
    list_contains(languages, 'SQL')::INTEGER AS has_sql,
    has_python * has_sql AS python_sql_group,
    has_r * has_sql AS r_sql_group,
    has_python * has_r * has_sql AS python_r_sql_group
FROM listed
