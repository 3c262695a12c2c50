-- uses: harmonized_answers
WITH labels AS (
    SELECT question_index, response, count(*) AS answer_count,
        list_sort(list(DISTINCT surveyed_in)) AS waves,
        count(DISTINCT surveyed_in) = max(waves_asked) AS in_all_waves,
        regexp_replace(
            translate(response, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ’', 'abcdefghijklmnopqrstuvwxyz'''),
            '[ \t\n\r]', '', 'g'
        ) AS folded
    FROM harmonized_answers
    NATURAL JOIN (
        SELECT question_index, count(DISTINCT surveyed_in) AS waves_asked
        FROM harmonized_answers GROUP BY ALL
    )
    WHERE question_index IN (SELECT col_eng FROM question_crosswalk)
    GROUP BY question_index, response
)
SELECT *, count(*) OVER (PARTITION BY question_index, folded) - 1 AS twin_count
FROM labels
