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
, q AS (SELECT country_code, measure, CAST(count(*) AS BIGINT) AS n, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL)
, w AS (SELECT q.*, q3 - q1 AS iqr,
  (SELECT min(value) FROM v WHERE v.country_code = q.country_code AND v.measure = q.measure AND value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max(value) FROM v WHERE v.country_code = q.country_code AND v.measure = q.measure AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q)
SELECT w.country_code, w.measure, w.n, q1, median, q3, iqr, whisker_low, whisker_high,
  (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.country_code = w.country_code AND v.measure = w.measure AND (value < whisker_low OR value > whisker_high)) AS n_fliers,
  (SELECT avg(value) FROM v WHERE v.measure = w.measure) AS panel_mean
FROM w
