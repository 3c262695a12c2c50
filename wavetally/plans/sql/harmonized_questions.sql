-- uses: question_catalog, canonical_names
SELECT DISTINCT
    surveyed_in, coalesce(col_eng, question_index) AS question_index,
    question_type, question_description
FROM question_catalog
LEFT JOIN canonical_names USING (surveyed_in, question_index)
