-- DuckDB reference query for employment_year, over the raw tables registered as views.
WITH employment_year AS (
  SELECT department_id, activity_code, gender, jobs, workplaces, exporters
  FROM employment_raw WHERE year = 2022
)
SELECT * FROM employment_year
