-- Each respondent's distinct answers to the crosswalk's questions.
-- uses: harmonized_answers
SELECT DISTINCT harmonized_answers.*, question_type
FROM harmonized_answers
JOIN question_crosswalk ON col_eng = question_index
