WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
),
latest AS (SELECT r.* FROM raw r WHERE r.year = (SELECT max(year) FROM raw)),
ranking AS (
SELECT country_code, country_name, year AS reference_year, gdp_current_usd, gdp_per_capita_usd, inflation_annual_pct,
  unemployment_pct, population_total,
  CAST(rank() OVER (ORDER BY gdp_current_usd DESC NULLS LAST) AS BIGINT) AS rank_gdp_total,
  CAST(rank() OVER (ORDER BY gdp_per_capita_usd DESC NULLS LAST) AS BIGINT) AS rank_gdp_per_capita,
  CAST(rank() OVER (ORDER BY inflation_annual_pct ASC NULLS LAST) AS BIGINT) AS rank_inflation,
  CAST(rank() OVER (ORDER BY unemployment_pct ASC NULLS LAST) AS BIGINT) AS rank_unemployment,
  CAST(rank() OVER (ORDER BY population_total DESC NULLS LAST) AS BIGINT) AS rank_population
FROM latest)
SELECT * FROM ranking
