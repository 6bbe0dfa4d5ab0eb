-- DuckDB reference query for province_build, over the raw tables registered as views.
WITH province_build AS (
  SELECT DISTINCT province_id, upper(province) AS province FROM employment_raw
)
SELECT * FROM province_build
