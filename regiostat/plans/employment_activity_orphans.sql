-- DuckDB reference query for employment_activity_orphans, over the raw tables registered as views.
WITH employment_year AS (
  SELECT department_id, activity_code, gender, jobs, workplaces, exporters
  FROM employment_raw WHERE year = 2022
)
SELECT activity_code, count(*)::BIGINT AS rows, sum(jobs)::BIGINT AS jobs
FROM employment_year
WHERE activity_code NOT IN (SELECT activity_code FROM activity_raw WHERE activity_code IS NOT NULL)
GROUP BY activity_code
