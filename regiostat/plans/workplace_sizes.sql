-- DuckDB reference query for workplace_sizes, over the raw tables registered as views.
WITH sized AS (
  SELECT activity_code, jobs, workplaces, jobs::DOUBLE / workplaces AS size
  FROM employment_raw WHERE year = 2022 AND jobs IS NOT NULL AND workplaces > 0
),
each_workplace AS (
  SELECT activity_code, size FROM sized, range(workplaces)
),
numbered AS (
  SELECT activity_code, size, row_number() OVER (PARTITION BY activity_code ORDER BY size) AS place, count(*) OVER (PARTITION BY activity_code) AS n
  FROM each_workplace
)
SELECT activity_code, max(n)::BIGINT AS workplaces,
       (SELECT sum(jobs)::DOUBLE / sum(workplaces) FROM sized s WHERE s.activity_code = n.activity_code) AS mean,
       min(CASE WHEN 4 * place >= n THEN size END) AS q1,
       min(CASE WHEN 2 * place >= n THEN size END) AS median,
       min(CASE WHEN 4 * place >= 3 * n THEN size END) AS q3
FROM numbered n GROUP BY activity_code
