WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
),
latest AS (SELECT r.* FROM raw r WHERE r.year = (SELECT max(year) FROM raw))

SELECT country_code, country_name, gdp_per_capita_usd, avg(gdp_per_capita_usd) OVER () AS sample_avg,
  gdp_per_capita_usd - avg(gdp_per_capita_usd) OVER () AS diff_vs_avg
FROM latest WHERE gdp_per_capita_usd IS NOT NULL
