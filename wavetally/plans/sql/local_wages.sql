-- uses: wage_currencies
SELECT DISTINCT ON (country) *
FROM (
    SELECT country, currency_unit,
        max(obs_value) FILTER (obs_year = 2022) AS wage_2022,
        max(obs_value) FILTER (obs_year = 2023) AS wage_2023,
        max(obs_value) FILTER (obs_year = 2024) AS wage_2024
    FROM wage_currencies
    GROUP BY ALL
)
ORDER BY country, wage_2022 IS NULL, currency_unit NULLS LAST
