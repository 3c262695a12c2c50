-- uses: submissions
SELECT *, row_number() OVER (ORDER BY surveyed_in, file_pos) - 1 AS id
FROM submissions
WHERE respondent_id > 0
