-- uses: respondent_profile, gdp_by_country
SELECT country, area, local_name, gdp_2022, gdp_2023,
    CASE
        WHEN gdp_2023 < 10000 THEN '低收入'
        WHEN gdp_2023 < 25000 THEN '中低收入'
        WHEN gdp_2023 < 50000 THEN '中高收入'
        WHEN gdp_2023 > 50000 THEN '高收入'
        ELSE 'Unknown'
    END AS gdp_group
FROM (SELECT DISTINCT country FROM respondent_profile WHERE country IS NOT NULL)
LEFT JOIN (
    SELECT DISTINCT ON (country) *
    FROM country_areas
    ORDER BY country, area NULLS LAST, local_name NULLS LAST
) USING (country)
LEFT JOIN gdp_by_country USING (country)
