SELECT *
FROM (
    SELECT coalesce(fix_value, geo_name) AS country, geo_code,
        max(gdp_pcap) FILTER (obs_year = 2022 AND NOT isnan(gdp_pcap)) AS gdp_2022,
        max(gdp_pcap) FILTER (obs_year = 2023 AND NOT isnan(gdp_pcap)) AS gdp_2023
    FROM gdp_points
    JOIN geo_entities USING (geo_code)
    LEFT JOIN country_fixes ON fix_kind = 'gdp_name' AND country_name = geo_name
    WHERE obs_year IN (2022, 2023) AND geo_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY geo_code = min(geo_code) OVER (PARTITION BY country)
