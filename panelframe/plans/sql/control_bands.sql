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
long AS (
  UNPIVOT (SELECT country_code, year, gdp_usd, gdp_per_capita_usd, inflation_pct, unemployment_pct, population FROM staged)
  ON gdp_usd, gdp_per_capita_usd, inflation_pct, unemployment_pct, population INTO NAME measure VALUE value
)

, v AS (SELECT * FROM long WHERE value IS NOT NULL AND measure IN ('gdp_per_capita_usd', 'inflation_pct', 'unemployment_pct'))
, per AS (SELECT country_code, measure, avg(value) AS mean, stddev_pop(value) AS sd_pop FROM v GROUP BY ALL)
, g AS (SELECT measure, avg(value) AS global_mean, stddev_samp(value) AS gsd FROM v GROUP BY measure)
SELECT per.country_code, per.measure, mean, sd_pop, mean - sd_pop AS band1_low, mean + sd_pop AS band1_high,
  mean - 3 * sd_pop AS band3_low, mean + 3 * sd_pop AS band3_high, global_mean, global_mean - 3 * gsd AS global_low,
  global_mean + 3 * gsd AS global_high
FROM per JOIN g USING (measure)
