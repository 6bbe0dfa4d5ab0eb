-- DuckDB reference query for leading_activity, over the raw tables registered as views.
WITH department_build AS (
  SELECT DISTINCT department_id, province_id, upper(translate(department, 'áéíóúÁÉÍÓÚäü', 'aeiouAEIOUau')) AS department
  FROM employment_raw
  UNION
  SELECT 99999::BIGINT, 94::BIGINT, 'ISLAS LEJANAS'
),
province_build AS (
  SELECT DISTINCT province_id, upper(province) AS province FROM employment_raw
),
catalogue AS (
  SELECT d.department_id, d.province_id, d.department, p.province
  FROM department_build d JOIN province_build p ON d.province_id = p.province_id
),
employment_year AS (
  SELECT department_id, activity_code, gender, jobs, workplaces, exporters
  FROM employment_raw WHERE year = 2022
),
dept_jobs AS (
  SELECT department_id, sum(jobs) AS department_jobs FROM employment_year GROUP BY department_id
),
province_total AS (
  SELECT b.province_id, sum(d.department_jobs) AS total
  FROM department_build b JOIN dept_jobs d ON b.department_id = d.department_id
  GROUP BY b.province_id
),
province_avg AS (
  SELECT t.province_id, t.total, (SELECT count(*) FROM catalogue c WHERE c.province_id = t.province_id) AS members
  FROM province_total t
),
kept AS (
  SELECT c.department_id, c.province, c.department
  FROM catalogue c
  JOIN dept_jobs d ON c.department_id = d.department_id
  JOIN province_avg pa ON c.province_id = pa.province_id
  WHERE d.department_jobs > pa.total::DOUBLE / pa.members
),
code_jobs AS (
  SELECT department_id, activity_code, sum(jobs) AS jobs FROM employment_year GROUP BY department_id, activity_code
),
best AS (
  SELECT department_id, max(jobs) AS best_jobs FROM code_jobs GROUP BY department_id
)
SELECT k.province, k.department, left(CAST(cj.activity_code AS VARCHAR), 3) AS activity_group, cj.jobs::BIGINT AS jobs
FROM kept k
JOIN best b ON k.department_id = b.department_id
JOIN code_jobs cj ON cj.department_id = b.department_id AND cj.jobs = b.best_jobs
ORDER BY province ASC NULLS LAST, jobs DESC NULLS LAST
