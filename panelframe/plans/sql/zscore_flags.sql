WITH raw AS (
  SELECT country_code, country_name, year,
         CASE WHEN isnan(gdp_current_usd) THEN NULL ELSE gdp_current_usd END AS gdp_current_usd, CASE WHEN isnan(gdp_per_capita_usd) THEN NULL ELSE gdp_per_capita_usd END AS gdp_per_capita_usd, CASE WHEN isnan(inflation_annual_pct) THEN NULL ELSE inflation_annual_pct END AS inflation_annual_pct,
         CASE WHEN isnan(unemployment_pct) THEN NULL ELSE unemployment_pct END AS unemployment_pct, CASE WHEN isnan(population_total) THEN NULL ELSE population_total END AS population_total
  FROM economic_indicators
)

, k AS (SELECT * FROM raw WHERE year >= 2000)
, st AS (SELECT avg(gdp_per_capita_usd) AS m1, stddev_samp(gdp_per_capita_usd) AS s1, avg(inflation_annual_pct) AS m2,
  stddev_samp(inflation_annual_pct) AS s2, avg(unemployment_pct) AS m3, stddev_samp(unemployment_pct) AS s3,
  avg(population_total) AS m4, stddev_samp(population_total) AS s4 FROM k)
, z AS (SELECT k.country_code, k.country_name, k.year, k.gdp_current_usd, k.gdp_per_capita_usd, k.inflation_annual_pct,
  k.unemployment_pct, k.population_total,
  CAST(ROUND(CAST(printf('%.15g', ((k.gdp_per_capita_usd - m1) / NULLIF(s1, 0))) AS DECIMAL(38,12)), 4) AS DOUBLE) AS z_gdp_per_capita,
  CAST(ROUND(CAST(printf('%.15g', ((k.inflation_annual_pct - m2) / NULLIF(s2, 0))) AS DECIMAL(38,12)), 4) AS DOUBLE) AS z_inflation,
  CAST(ROUND(CAST(printf('%.15g', ((k.unemployment_pct - m3) / NULLIF(s3, 0))) AS DECIMAL(38,12)), 4) AS DOUBLE) AS z_unemployment,
  CAST(ROUND(CAST(printf('%.15g', ((k.population_total - m4) / NULLIF(s4, 0))) AS DECIMAL(38,12)), 4) AS DOUBLE) AS z_population
  FROM k CROSS JOIN st)
, f AS (SELECT *,
  CASE WHEN abs(z_gdp_per_capita) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS flag_gdp_per_capita,
  CASE WHEN abs(z_inflation) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS flag_inflation,
  CASE WHEN abs(z_unemployment) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS flag_unemployment,
  CASE WHEN abs(z_population) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS flag_population FROM z)
SELECT *, CAST((flag_gdp_per_capita = 'OUTLIER')::INT + (flag_inflation = 'OUTLIER')::INT + (flag_unemployment = 'OUTLIER')::INT
  + (flag_population = 'OUTLIER')::INT AS INTEGER) AS total_outlier_flags FROM f
