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
focus AS (SELECT DISTINCT area_code FROM cohort_members WHERE cohort = 'focus'),
enriched AS (
  SELECT s.country_code, s.country_name, s.year, s.gdp_usd, s.gdp_per_capita_usd, s.inflation_pct,
         s.unemployment_pct, s.population,
         CAST(ROUND(CAST(printf('%.15g', ((s.gdp_usd - lag(s.gdp_usd) OVER w) / NULLIF(lag(s.gdp_usd) OVER w, 0) * 100)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS gdp_growth_pct,
         CAST(ROUND(CAST(printf('%.15g', ((s.gdp_per_capita_usd - lag(s.gdp_per_capita_usd) OVER w) / NULLIF(lag(s.gdp_per_capita_usd) OVER w, 0) * 100)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS gdp_per_capita_growth_pct,
         CAST(ROUND(CAST(printf('%.15g', (least(s.gdp_per_capita_usd / 80000.0 * 50, 50.0) + greatest(25 - abs(coalesce(s.inflation_pct, 5.0) - 2) * 2, 0.0) + greatest(25 - coalesce(s.unemployment_pct, 10.0) * 2, 0.0))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS economic_health_score,
         f.area_code IS NOT NULL AS is_cohort
  FROM staged s LEFT JOIN focus f ON s.country_code = f.area_code
  WINDOW w AS (PARTITION BY s.country_code ORDER BY s.year)
),
bench AS (
  SELECT year, CAST(ROUND(CAST(printf('%.15g', (avg(gdp_per_capita_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS benchmark_gdp_per_capita,
         CAST(ROUND(CAST(printf('%.15g', (avg(inflation_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS benchmark_inflation_pct,
         CAST(ROUND(CAST(printf('%.15g', (avg(unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS benchmark_unemployment_pct,
         CAST(ROUND(CAST(printf('%.15g', (avg(economic_health_score))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS benchmark_health_score
  FROM enriched WHERE NOT is_cohort GROUP BY year
)
SELECT * FROM bench
