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
)
, c AS (SELECT * FROM staged WHERE gdp_per_capita_usd IS NOT NULL AND gdp_usd IS NOT NULL AND inflation_pct IS NOT NULL AND unemployment_pct IS NOT NULL AND population IS NOT NULL)
SELECT 'gdp_per_capita_usd' AS measure_x, 'gdp_usd' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(gdp_usd, gdp_per_capita_usd) / NULLIF(sqrt(regr_sxx(gdp_usd, gdp_per_capita_usd) * regr_syy(gdp_usd, gdp_per_capita_usd)), 0) END AS r FROM c
UNION ALL
SELECT 'gdp_per_capita_usd' AS measure_x, 'inflation_pct' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(inflation_pct, gdp_per_capita_usd) / NULLIF(sqrt(regr_sxx(inflation_pct, gdp_per_capita_usd) * regr_syy(inflation_pct, gdp_per_capita_usd)), 0) END AS r FROM c
UNION ALL
SELECT 'gdp_per_capita_usd' AS measure_x, 'unemployment_pct' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(unemployment_pct, gdp_per_capita_usd) / NULLIF(sqrt(regr_sxx(unemployment_pct, gdp_per_capita_usd) * regr_syy(unemployment_pct, gdp_per_capita_usd)), 0) END AS r FROM c
UNION ALL
SELECT 'gdp_per_capita_usd' AS measure_x, 'population' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(population, gdp_per_capita_usd) / NULLIF(sqrt(regr_sxx(population, gdp_per_capita_usd) * regr_syy(population, gdp_per_capita_usd)), 0) END AS r FROM c
UNION ALL
SELECT 'gdp_usd' AS measure_x, 'inflation_pct' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(inflation_pct, gdp_usd) / NULLIF(sqrt(regr_sxx(inflation_pct, gdp_usd) * regr_syy(inflation_pct, gdp_usd)), 0) END AS r FROM c
UNION ALL
SELECT 'gdp_usd' AS measure_x, 'unemployment_pct' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(unemployment_pct, gdp_usd) / NULLIF(sqrt(regr_sxx(unemployment_pct, gdp_usd) * regr_syy(unemployment_pct, gdp_usd)), 0) END AS r FROM c
UNION ALL
SELECT 'gdp_usd' AS measure_x, 'population' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(population, gdp_usd) / NULLIF(sqrt(regr_sxx(population, gdp_usd) * regr_syy(population, gdp_usd)), 0) END AS r FROM c
UNION ALL
SELECT 'inflation_pct' AS measure_x, 'unemployment_pct' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(unemployment_pct, inflation_pct) / NULLIF(sqrt(regr_sxx(unemployment_pct, inflation_pct) * regr_syy(unemployment_pct, inflation_pct)), 0) END AS r FROM c
UNION ALL
SELECT 'inflation_pct' AS measure_x, 'population' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(population, inflation_pct) / NULLIF(sqrt(regr_sxx(population, inflation_pct) * regr_syy(population, inflation_pct)), 0) END AS r FROM c
UNION ALL
SELECT 'unemployment_pct' AS measure_x, 'population' AS measure_y, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) >= 2 THEN regr_sxy(population, unemployment_pct) / NULLIF(sqrt(regr_sxx(population, unemployment_pct) * regr_syy(population, unemployment_pct)), 0) END AS r FROM c
