-- uses: country_gdp, local_wages
WITH priced AS (
    SELECT country, area, gdp_group, coalesce(currency_unit, fix_value) AS currency_unit, wage_2022
    FROM country_gdp
    LEFT JOIN local_wages USING (country)
    LEFT JOIN country_fixes ON fix_kind = 'currency' AND country_name = country
), rates AS (
    SELECT currency_unit, arg_max(usd_per_unit, entry_no) AS usd_exchange_rate
    FROM usd_rates
    GROUP BY currency_unit
    HAVING NOT isnan(usd_exchange_rate)
), converted AS (
    SELECT *, wage_2022 * usd_exchange_rate AS minimum_wage_in_usd,
        minimum_wage_in_usd * 12 AS observed
    FROM priced
    LEFT JOIN rates USING (currency_unit)
), offered AS (
    SELECT *,
        if(area IS NULL, NULL, avg(observed) OVER (PARTITION BY area, gdp_group)) AS area_band,
        if(area IS NULL, NULL, avg(observed) OVER (PARTITION BY gdp_group)) AS band
    FROM converted
)
SELECT * EXCLUDE (observed, area_band, band),
    coalesce(observed, area_band, band) AS annual_salary,
    CASE
        WHEN observed IS NOT NULL THEN 'observed'
        WHEN area_band IS NOT NULL THEN 'area_band'
        WHEN band IS NOT NULL THEN 'band'
        ELSE 'none'
    END AS wage_source
FROM offered
