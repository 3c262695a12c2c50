-- uses: profile_crosstabs
WITH totals AS (
    SELECT question_a, question_b, sum(respondent_count)::BIGINT AS total
    FROM profile_crosstabs GROUP BY ALL
), rows_a AS (
    SELECT question_a, question_b, answer_a, sum(respondent_count) AS total_a
    FROM profile_crosstabs GROUP BY ALL
), columns_b AS (
    SELECT question_a, question_b, answer_b, sum(respondent_count) AS total_b
    FROM profile_crosstabs GROUP BY ALL
), every_cell AS (
    SELECT *, coalesce(respondent_count, 0) AS observed, total_a * total_b / total AS expected
    FROM totals NATURAL JOIN rows_a NATURAL JOIN columns_b NATURAL LEFT JOIN profile_crosstabs
)
SELECT question_a, question_b, total AS respondent_count,
    count(DISTINCT answer_a) AS levels_a,
    count(DISTINCT answer_b) AS levels_b,
    sum(pow(observed - expected, 2) / expected) AS chi_square,
    sqrt(chi_square / nullif(total * (least(levels_a, levels_b) - 1), 0)) AS cramers_v
FROM every_cell
GROUP BY question_a, question_b, total
