-- DuckDB reference query for population_orphans, over the raw tables registered as views.
WITH cells AS (
  SELECT file, row_no,
         CASE WHEN c0 IN ('', 'nan', 'NaN') THEN NULL ELSE c0 END AS c0,
         CASE WHEN c1 IN ('', 'nan', 'NaN') THEN NULL ELSE c1 END AS c1,
         CASE WHEN c2 IN ('', 'nan', 'NaN') THEN NULL ELSE c2 END AS c2,
         CASE WHEN c3 IN ('', 'nan', 'NaN') THEN NULL ELSE c3 END AS c3,
         CASE WHEN c4 IN ('', 'nan', 'NaN') THEN NULL ELSE c4 END AS c4
  FROM census_grid
),
tagged AS (
  SELECT *,
         coalesce(strpos(c1, '#') > 0, false) AS is_header,
         NOT coalesce(strpos(c1, '#') > 0, false) AND coalesce(strpos(c1, 'RESUMEN') > 0, false) AS is_end
  FROM cells
),
scoped AS (
  SELECT *,
         sum(CASE WHEN is_end THEN 1 ELSE 0 END) OVER (PARTITION BY file ORDER BY row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stops,
         max(CASE WHEN is_header THEN row_no END) OVER (PARTITION BY file ORDER BY row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header_row
  FROM tagged
),
headers AS (
  SELECT file, row_no,
         CASE WHEN regexp_full_match(regexp_replace(split_part(c1, '#', 2), '^\s+|\s+$', '', 'g'), '[0-9]+')
              THEN TRY_CAST(regexp_replace(split_part(c1, '#', 2), '^\s+|\s+$', '', 'g') AS BIGINT) END AS department_id,
         c2 AS department
  FROM tagged WHERE is_header
),
census_flatten AS (
  SELECT s.file, s.row_no, h.department_id, h.department,
         CASE WHEN regexp_full_match(s.c1, '[0-9]+') THEN TRY_CAST(s.c1 AS BIGINT) END AS age,
         CASE WHEN regexp_full_match(s.c2, '[0-9]+') THEN TRY_CAST(s.c2 AS BIGINT) END AS people,
         TRY_CAST(replace(s.c3, ',', '.') AS DOUBLE) AS pct,
         TRY_CAST(replace(s.c4, ',', '.') AS DOUBLE) AS cum_pct
  FROM scoped s LEFT JOIN headers h ON s.file = h.file AND s.header_row = h.row_no
  WHERE s.stops = 0 AND NOT s.is_header
    AND regexp_full_match(s.c1, '[0-9.,]*[0-9][0-9.,]*')
    AND regexp_full_match(s.c2, '[0-9.,]*[0-9][0-9.,]*')
    AND regexp_full_match(s.c3, '[0-9.,]*[0-9][0-9.,]*')
    AND regexp_full_match(s.c4, '[0-9.,]*[0-9][0-9.,]*')
),
population_build AS (
  SELECT CASE department_id WHEN 86999 THEN 86001 WHEN 90999 THEN 90001 WHEN 94999 THEN 94001
              ELSE department_id END AS department_id,
         age, people
  FROM census_flatten
),
department_build AS (
  SELECT DISTINCT department_id, province_id, upper(translate(department, 'áéíóúÁÉÍÓÚäü', 'aeiouAEIOUau')) AS department
  FROM employment_raw
  UNION
  SELECT 99999::BIGINT, 94::BIGINT, 'ISLAS LEJANAS'
)
SELECT department_id, count(*)::BIGINT AS rows, sum(people)::BIGINT AS people
FROM population_build
WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM department_build)
GROUP BY department_id
