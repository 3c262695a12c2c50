-- Every non-null cell of every wave, and whether it is a missing-value token.
-- uses: submissions
SELECT *,
    cell IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) AS is_token
FROM (
    SELECT 2020 AS surveyed_in, *
    FROM (UNPIVOT wave_2020 ON COLUMNS(* EXCLUDE (file_pos)) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 2021, *
    FROM (UNPIVOT wave_2021 ON COLUMNS(* EXCLUDE (file_pos)) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 2022, *
    FROM (UNPIVOT wave_2022 ON COLUMNS(* EXCLUDE (file_pos)) INTO NAME column_name VALUE cell)
)
JOIN submissions USING (surveyed_in, file_pos)
