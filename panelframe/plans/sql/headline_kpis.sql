WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
),
pp AS (
SELECT year, CAST(count(DISTINCT country_code) AS BIGINT) AS countries_count,
  CAST(ROUND(CAST(printf('%.15g', (sum(gdp_current_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS world_gdp_total_usd, CAST(ROUND(CAST(printf('%.15g', (avg(gdp_current_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_gdp_usd,
  CAST(ROUND(CAST(printf('%.15g', (avg(gdp_per_capita_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_gdp_per_capita_usd,
  CAST(ROUND(CAST(printf('%.15g', (avg(inflation_annual_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_inflation_pct, CAST(ROUND(CAST(printf('%.15g', (min(inflation_annual_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_inflation_pct, CAST(ROUND(CAST(printf('%.15g', (max(inflation_annual_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_inflation_pct,
  CAST(ROUND(CAST(printf('%.15g', (avg(unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_unemployment_pct, CAST(ROUND(CAST(printf('%.15g', (min(unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_unemployment_pct, CAST(ROUND(CAST(printf('%.15g', (max(unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_unemployment_pct,
  CAST(ROUND(CAST(printf('%.15g', (sum(population_total))) AS DECIMAL(38,12)), 0) AS DOUBLE) AS world_population_total, CAST(ROUND(CAST(printf('%.15g', (avg(population_total))) AS DECIMAL(38,12)), 0) AS DOUBLE) AS avg_population_per_country
FROM raw WHERE year >= 2000 GROUP BY year)

SELECT c.year AS latest_year, c.world_gdp_total_usd, p.world_gdp_total_usd AS prior_world_gdp_total_usd,
  (c.world_gdp_total_usd - p.world_gdp_total_usd) / NULLIF(p.world_gdp_total_usd, 0) * 100 AS world_gdp_change_pct,
  CASE WHEN (c.world_gdp_total_usd - p.world_gdp_total_usd) / NULLIF(p.world_gdp_total_usd, 0) > 0 THEN 'up'
       WHEN (c.world_gdp_total_usd - p.world_gdp_total_usd) / NULLIF(p.world_gdp_total_usd, 0) IS NOT NULL THEN 'down' END AS direction,
  c.avg_inflation_pct, c.avg_unemployment_pct
FROM pp c LEFT JOIN pp p ON p.year = c.year - 1
WHERE c.year = (SELECT max(year) FROM pp)
