-- uses: respondent_profile, gdp_by_country, wage_currencies
WITH named AS (
    SELECT unnest(['area', 'gdp_raw', 'gdp_fixed', 'wage_raw', 'wage_fixed']) AS lookup, *
    FROM (SELECT country, count(*) AS people FROM respondent_profile GROUP BY country)
), listed AS (
    SELECT 'area' AS lookup, country FROM country_areas
    UNION SELECT 'gdp_raw', geo_name FROM geo_entities JOIN gdp_points USING (geo_code)
        WHERE obs_year IN (2022, 2023)
    UNION SELECT 'gdp_fixed', country FROM gdp_by_country
    UNION SELECT 'wage_raw', ref_area_label FROM wage_observations
        WHERE obs_year >= 2022 AND classif1_label = 'Currency: Local currency'
    UNION SELECT 'wage_fixed', country FROM wage_currencies
)
SELECT *
FROM (
    SELECT lookup, country, 'survey_only' AS side, people AS respondent_count
    FROM named ANTI JOIN listed USING (lookup, country)
    UNION ALL
    SELECT lookup, country, 'lookup_only', 0
    FROM listed ANTI JOIN named USING (lookup, country)
)
WHERE country IS NOT NULL
