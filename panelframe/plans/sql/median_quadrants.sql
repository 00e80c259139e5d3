WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
),
latest AS (SELECT r.* FROM raw r WHERE r.year = (SELECT max(year) FROM raw))

, med AS (SELECT median(inflation_annual_pct) AS median_inflation, median(unemployment_pct) AS median_unemployment FROM latest)
, lv AS (SELECT l.country_code, l.country_name, l.inflation_annual_pct, l.unemployment_pct, l.population_total,
  m.median_inflation, m.median_unemployment,
  CASE WHEN l.inflation_annual_pct IS NULL THEN NULL WHEN l.inflation_annual_pct > m.median_inflation THEN 'High' ELSE 'Low' END AS inflation_level,
  CASE WHEN l.unemployment_pct IS NULL THEN NULL WHEN l.unemployment_pct > m.median_unemployment THEN 'High' ELSE 'Low' END AS unemployment_level
  FROM latest l CROSS JOIN med m)
SELECT *, inflation_level || ' inflation / ' || unemployment_level || ' unemployment' AS quadrant FROM lv
