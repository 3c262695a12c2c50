-- uses: wage_currencies
WITH figures AS (
    SELECT country, currency_unit, obs_year, count(DISTINCT obs_value) AS versions
    FROM wage_currencies
    GROUP BY ALL
)
SELECT country,
    list_sort(list_distinct(list(currency_unit))) AS currencies,
    count(*) > count(currency_unit) AS has_unnamed_currency,
    list_sort(list_distinct(list(if(versions > 1, obs_year, NULL)))) AS disputed_years
FROM figures
GROUP BY country
HAVING count(DISTINCT [currency_unit]) > 1 OR max(versions) > 1
