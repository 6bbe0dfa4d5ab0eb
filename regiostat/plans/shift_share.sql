-- DuckDB reference query for shift_share, over the raw tables registered as views.
WITH facts AS (
  SELECT department_id, activity_code,
         CASE WHEN year = (SELECT min(year) FROM employment_raw) THEN jobs ELSE 0 END AS base,
         CASE WHEN year = 2022 THEN jobs ELSE 0 END AS now
  FROM employment_raw
  WHERE jobs IS NOT NULL AND (year = 2022 OR year = (SELECT min(year) FROM employment_raw))
),
nation AS (SELECT sum(base) AS base, sum(now)::DOUBLE / nullif(sum(base), 0) - 1 AS growth FROM facts),
activity AS (SELECT activity_code, sum(now)::DOUBLE / nullif(sum(base), 0) - 1 AS growth FROM facts GROUP BY activity_code),
department AS (
  SELECT department_id, sum(facts.base) AS base_jobs, sum(now) AS jobs, sum(facts.base * (a.growth - n.growth)) AS mix
  FROM facts JOIN activity a USING (activity_code), nation n
  GROUP BY department_id
)
SELECT department_id, base_jobs::BIGINT AS base_jobs, jobs::BIGINT AS jobs, (jobs - base_jobs)::BIGINT AS change,
       base_jobs * growth AS national_effect,
       CASE WHEN growth IS NOT NULL THEN coalesce(mix, 0) END AS activity_effect,
       jobs - base_jobs - base_jobs * growth - coalesce(mix, 0) AS local_effect
FROM department, nation
