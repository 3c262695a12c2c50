-- uses: harmonized_answers
SELECT question, raw_answer, clean_answer,
    count(*) FILTER (surveyed_in = 2020) AS hits_2020,
    count(*) FILTER (surveyed_in = 2021) AS hits_2021,
    count(*) FILTER (surveyed_in = 2022) AS hits_2022,
    (
        SELECT count(*) FROM harmonized_answers AS final
        WHERE final.question_index = question AND final.response = raw_answer
    ) AS remaining
FROM answer_recodes
LEFT JOIN renamed_answers ON question_index = question AND response = raw_answer
GROUP BY question, raw_answer, clean_answer
