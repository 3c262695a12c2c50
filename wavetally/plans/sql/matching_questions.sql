-- uses: question_catalog
SELECT question_description,
    min(question_index) FILTER (surveyed_in = 2020) AS code_2020,
    min(question_index) FILTER (surveyed_in = 2021) AS code_2021,
    min(question_index) FILTER (surveyed_in = 2022) AS code_2022
FROM question_catalog
GROUP BY question_description
HAVING count(DISTINCT surveyed_in) = 3
