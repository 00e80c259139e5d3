WITH clean AS (
  SELECT country.id AS country_code, country.value AS country_name,
         CAST(regexp_extract(date, '^\s*([0-9]{4})\s*$', 1) AS INTEGER) AS year,
         CAST(trim(value) AS DOUBLE) AS value, indicator_name AS indicator
  FROM observations
  WHERE regexp_matches(date, '^\s*([0-9]{4})\s*$')
    AND regexp_matches(trim(value), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
SELECT * FROM clean
