-- DuckDB reference query for employment_duplicate_keys, over the raw tables registered as views.
WITH employment_year AS (
  SELECT department_id, activity_code, gender, jobs, workplaces, exporters
  FROM employment_raw WHERE year = 2022
)
SELECT department_id, activity_code, gender, count(*)::BIGINT AS rows FROM employment_year GROUP BY department_id, activity_code, gender HAVING count(*) > 1
