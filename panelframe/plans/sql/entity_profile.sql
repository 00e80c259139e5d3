WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
)

SELECT country_code, min(country_name) AS country_name, CAST(count(*) AS BIGINT) AS years_reported,
  min(year) AS first_year, max(year) AS last_year,
  CAST(ROUND(CAST(printf('%.15g', (avg(gdp_current_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_gdp_usd, CAST(ROUND(CAST(printf('%.15g', (min(gdp_current_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_gdp_usd, CAST(ROUND(CAST(printf('%.15g', (max(gdp_current_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_gdp_usd,
  CAST(ROUND(CAST(printf('%.15g', (avg(gdp_per_capita_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_gdp_per_capita_usd, CAST(ROUND(CAST(printf('%.15g', (min(gdp_per_capita_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_gdp_per_capita_usd, CAST(ROUND(CAST(printf('%.15g', (max(gdp_per_capita_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_gdp_per_capita_usd,
  CAST(ROUND(CAST(printf('%.15g', (avg(inflation_annual_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_inflation_pct, CAST(ROUND(CAST(printf('%.15g', (min(inflation_annual_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_inflation_pct, CAST(ROUND(CAST(printf('%.15g', (max(inflation_annual_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_inflation_pct,
  CAST(ROUND(CAST(printf('%.15g', (avg(unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_unemployment_pct, CAST(ROUND(CAST(printf('%.15g', (min(unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_unemployment_pct, CAST(ROUND(CAST(printf('%.15g', (max(unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_unemployment_pct,
  CAST(ROUND(CAST(printf('%.15g', (avg(population_total))) AS DECIMAL(38,12)), 0) AS DOUBLE) AS avg_population, CAST(ROUND(CAST(printf('%.15g', (max(population_total))) AS DECIMAL(38,12)), 0) AS DOUBLE) AS max_population
FROM raw WHERE year >= 2000 GROUP BY country_code
