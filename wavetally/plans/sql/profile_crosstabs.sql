-- uses: respondent_profile
WITH given AS (
    UNPIVOT respondent_profile ON COLUMNS(* EXCLUDE (id, surveyed_in, job_title_group))
    INTO NAME question VALUE answer
), cells AS (
    SELECT a.question AS question_a, b.question AS question_b,
        a.answer AS answer_a, b.answer AS answer_b, count(*) AS respondent_count
    FROM given AS a
    JOIN given AS b ON a.id = b.id AND a.question < b.question
    GROUP BY ALL
)
SELECT *,
    respondent_count / sum(respondent_count) OVER row_a AS share_of_a,
    respondent_count / sum(respondent_count) OVER column_b AS share_of_b,
    sum(respondent_count) OVER row_a * sum(respondent_count) OVER column_b
        / sum(respondent_count) OVER (PARTITION BY question_a, question_b) AS expected_count
FROM cells
WINDOW row_a AS (PARTITION BY question_a, question_b, answer_a),
    column_b AS (PARTITION BY question_a, question_b, answer_b)
