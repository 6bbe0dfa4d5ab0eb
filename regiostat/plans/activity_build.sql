-- DuckDB reference query for activity_build, over the raw tables registered as views.
WITH activity_build AS (
  SELECT DISTINCT activity_code, activity FROM activity_raw
)
SELECT * FROM activity_build
