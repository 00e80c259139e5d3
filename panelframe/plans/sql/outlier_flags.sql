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
, f AS (SELECT measure, CAST(count(*) AS BIGINT) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
  avg(value) AS m, stddev_samp(value) AS s FROM v GROUP BY measure)
, g AS (SELECT measure, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_iqr, q3 + 1.5 * (q3 - q1) AS upper_iqr,
  m - 3 * s AS lower_3s, m + 3 * s AS upper_3s FROM f)
, c AS (SELECT g.measure, CAST(count(*) FILTER (WHERE v.value < g.lower_iqr OR v.value > g.upper_iqr) AS BIGINT) AS n_iqr_outliers,
  CAST(count(*) FILTER (WHERE v.value < g.lower_3s OR v.value > g.upper_3s) AS BIGINT) AS n_3sigma_outliers
  FROM g JOIN v USING (measure) GROUP BY g.measure)
SELECT g.*, c.n_iqr_outliers, c.n_3sigma_outliers, c.n_iqr_outliers * 100.0 / g.n AS iqr_outlier_pct FROM g JOIN c USING (measure)
