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
summary0 AS (
  SELECT e.country_code, min(e.country_name) AS country_name, bool_or(e.is_cohort) AS is_cohort,
         CAST(count(*) AS BIGINT) AS years_reported, min(e.year) AS first_year, max(e.year) AS last_year,
         CAST(ROUND(CAST(printf('%.15g', (avg(e.gdp_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_gdp_usd, CAST(ROUND(CAST(printf('%.15g', (avg(e.gdp_per_capita_usd))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_gdp_per_capita_usd,
         CAST(ROUND(CAST(printf('%.15g', (avg(e.inflation_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_inflation_pct, CAST(ROUND(CAST(printf('%.15g', (avg(e.unemployment_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_unemployment_pct,
         CAST(ROUND(CAST(printf('%.15g', (avg(e.population))) AS DECIMAL(38,12)), 0) AS DOUBLE) AS avg_population, CAST(ROUND(CAST(printf('%.15g', (avg(e.gdp_growth_pct))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_gdp_growth_pct,
         CAST(ROUND(CAST(printf('%.15g', (avg(e.economic_health_score))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_health_score,
         max(CASE WHEN e.year = l.latest THEN e.gdp_usd END) AS latest_gdp_usd,
         max(CASE WHEN e.year = l.latest THEN e.gdp_per_capita_usd END) AS latest_gdp_per_capita_usd,
         max(CASE WHEN e.year = l.latest THEN e.inflation_pct END) AS latest_inflation_pct,
         max(CASE WHEN e.year = l.latest THEN e.unemployment_pct END) AS latest_unemployment_pct,
         max(CASE WHEN e.year = l.latest THEN e.population END) AS latest_population,
         max(CASE WHEN e.year = l.latest THEN e.gdp_growth_pct END) AS latest_gdp_growth_pct,
         max(CASE WHEN e.year = l.latest THEN e.economic_health_score END) AS latest_health_score
  FROM enriched e CROSS JOIN (SELECT max(year) AS latest FROM enriched) l
  GROUP BY e.country_code
),
summary AS (
  SELECT *,
         CASE WHEN latest_health_score >= 70 THEN 'High Performer' WHEN latest_health_score >= 45 THEN 'Mid Performer'
              WHEN latest_health_score >= 20 THEN 'Developing' ELSE 'Needs Attention' END AS performance_tier,
         CAST(rank() OVER (ORDER BY latest_gdp_per_capita_usd DESC NULLS LAST) AS BIGINT) AS rank_gdp_per_capita
  FROM summary0
)

SELECT performance_tier, sum(latest_health_score) FILTER (WHERE is_cohort)
  / NULLIF(count(DISTINCT country_code) FILTER (WHERE is_cohort), 0)::DOUBLE AS cohort_avg_health_score
FROM summary GROUP BY performance_tier
