-- Every row of every wave, numbered from 0 within its wave. Row 0 holds the question texts.
SELECT *, row_number() OVER (PARTITION BY surveyed_in ORDER BY file_pos) - 1 AS respondent_id
FROM (
    SELECT 2020 AS surveyed_in, file_pos FROM wave_2020
    UNION ALL SELECT 2021, file_pos FROM wave_2021
    UNION ALL SELECT 2022, file_pos FROM wave_2022
)
