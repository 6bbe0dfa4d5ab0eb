-- DuckDB reference query for activity_duplicate_codes, over the raw tables registered as views.
WITH activity_build AS (
  SELECT DISTINCT activity_code, activity FROM activity_raw
)
SELECT activity_code, count(*)::BIGINT AS rows FROM activity_build GROUP BY activity_code HAVING count(*) > 1
