WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
),
staged AS (
  SELECT country_code, min(country_name) AS country_name, year,
         avg(gdp_current_usd) AS gdp_usd, avg(gdp_per_capita_usd) AS gdp_per_capita_usd,
         avg(inflation_annual_pct) AS inflation_pct, avg(unemployment_pct) AS unemployment_pct,
         avg(population_total) AS population
  FROM (SELECT DISTINCT * FROM raw
        WHERE country_code IS NOT NULL AND year IS NOT NULL AND gdp_current_usd IS NOT NULL)
  GROUP BY country_code, year
),
filled AS (
  SELECT country_code, year,
         last_value(gdp_per_capita_usd IGNORE NULLS) OVER w AS g,
         last_value(inflation_pct IGNORE NULLS) OVER w AS i,
         last_value(unemployment_pct IGNORE NULLS) OVER w AS u
  FROM staged
  WINDOW w AS (PARTITION BY country_code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lagged AS (
  SELECT *, lag(g) OVER p AS pg, lag(i) OVER p AS pi, lag(u) OVER p AS pu
  FROM filled
  WINDOW p AS (PARTITION BY country_code ORDER BY year)
)
SELECT country_code, year,
       CASE WHEN pg = 0 THEN NULL ELSE (g - pg) / pg * 100 END AS gdp_per_capita_usd_pct_change,
       CASE WHEN pi = 0 THEN NULL ELSE (i - pi) / pi * 100 END AS inflation_pct_pct_change,
       CASE WHEN pu = 0 THEN NULL ELSE (u - pu) / pu * 100 END AS unemployment_pct_pct_change
FROM lagged
