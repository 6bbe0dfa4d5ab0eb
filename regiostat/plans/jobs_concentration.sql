-- DuckDB reference query for jobs_concentration, over the raw tables registered as views.
WITH pairs AS (
  SELECT department_id, activity_code, sum(jobs) AS jobs
  FROM employment_raw WHERE year = 2022 AND jobs IS NOT NULL
  GROUP BY ALL HAVING sum(jobs) > 0
)
SELECT p.department_id, p.activity_code, p.jobs::BIGINT AS jobs,
       (SELECT count(*) + 1 FROM pairs q WHERE q.jobs > p.jobs)::BIGINT AS position,
       (SELECT sum(jobs) FROM pairs q WHERE q.jobs >= p.jobs)::DOUBLE / (SELECT sum(jobs) FROM pairs) AS top_share
FROM pairs p
