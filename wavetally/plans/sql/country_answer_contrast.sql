-- uses: canonical_answers, respondent_profile
WITH given AS (
    SELECT id, country, question_index, response
    FROM canonical_answers
    JOIN respondent_profile USING (id)
    WHERE country IS NOT NULL AND question_index != 'country'
)
SELECT country, question_index, response, respondent_count,
    respondent_count / base AS country_share,
    (world_count - respondent_count) / nullif(world_base - base, 0) AS rest_share,
    country_share / nullif(rest_share, 0) AS share_ratio
FROM (SELECT * EXCLUDE (id), count(*) AS respondent_count FROM given GROUP BY ALL)
NATURAL JOIN (SELECT country, question_index, count(DISTINCT id) AS base FROM given GROUP BY ALL)
NATURAL JOIN (SELECT question_index, response, count(*) AS world_count FROM given GROUP BY ALL)
NATURAL JOIN (SELECT question_index, count(DISTINCT id) AS world_base FROM given GROUP BY ALL)
