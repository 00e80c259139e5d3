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

, v AS (SELECT * FROM long WHERE value IS NOT NULL AND measure IN ('gdp_per_capita_usd', 'inflation_pct', 'unemployment_pct', 'gdp_usd'))
, a AS (SELECT measure, count(*) AS n, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS sd,
  min(value) AS min, max(value) AS max, var_pop(value) AS m2 FROM v GROUP BY measure)
, c AS (SELECT a.measure, avg(power(v.value - a.mean, 3)) AS m3, avg(power(v.value - a.mean, 4)) AS m4 FROM v JOIN a USING (measure) GROUP BY a.measure)
SELECT a.measure, CAST(a.n AS BIGINT) AS n, mean, median, sd, min, max,
  CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness,
  CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3.0)) END AS kurtosis,
  mean - 3 * sd AS minus_3sd, mean - sd AS minus_1sd, mean + sd AS plus_1sd, mean + 3 * sd AS plus_3sd
FROM a JOIN c USING (measure)
