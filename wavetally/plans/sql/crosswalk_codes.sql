-- The crosswalk with one row per entry and wave, marking the entry that wins each code.
SELECT *, sort_no = min(sort_no) OVER (PARTITION BY surveyed_in, code) AND code != '-' AS wins
FROM (
    SELECT sort_no, col_eng, question_type AS entry_type,
        unnest([2020, 2021, 2022]) AS surveyed_in,
        unnest([code_2020, code_2021, code_2022]) AS code
    FROM question_crosswalk
)
