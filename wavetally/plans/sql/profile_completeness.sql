-- uses: enriched_respondents
SELECT salary_group, column_name,
    count(*) AS respondent_count,
    count(*) FILTER (is_filled) AS filled_count,
    filled_count / respondent_count AS filled_share
FROM (
    UNPIVOT (
        SELECT salary_group, COLUMNS(* EXCLUDE (id, surveyed_in, salary_group)) IS NOT NULL
        FROM enriched_respondents
    )
    ON COLUMNS(* EXCLUDE (salary_group)) INTO NAME column_name VALUE is_filled
)
GROUP BY salary_group, column_name
