-- uses: crosswalk_codes
SELECT surveyed_in, code AS question_index, col_eng
FROM crosswalk_codes
WHERE wins
