-- Each respondent's distinct answers to the four questions about tools.
-- uses: harmonized_answers
SELECT DISTINCT *, question_index || '=' || response AS tool
FROM harmonized_answers
WHERE question_index IN ('prog_lang', 'ide_tool', 'visualization', 'ml_framework')
