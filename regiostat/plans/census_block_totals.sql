-- DuckDB reference query for census_block_totals, over the raw tables registered as views.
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
lines AS (
  SELECT s.file, s.header_row AS header_row_no, h.department_id, h.department, s.c1,
         NOT s.is_header AND coalesce(regexp_full_match(s.c1, '[0-9.,]*[0-9][0-9.,]*')
              AND regexp_full_match(s.c2, '[0-9.,]*[0-9][0-9.,]*')
              AND regexp_full_match(s.c3, '[0-9.,]*[0-9][0-9.,]*')
              AND regexp_full_match(s.c4, '[0-9.,]*[0-9][0-9.,]*'), false) AS is_data,
         CASE WHEN regexp_full_match(s.c2, '[0-9]+') THEN TRY_CAST(s.c2 AS BIGINT) END AS people
  FROM scoped s LEFT JOIN headers h ON s.file = h.file AND s.header_row = h.row_no
  WHERE s.stops = 0
)
SELECT file, header_row_no, department_id, department,
       count(*) FILTER (WHERE is_data) AS age_lines,
       CAST(sum(people) FILTER (WHERE is_data) AS BIGINT) AS age_people,
       count(*) FILTER (WHERE is_data AND people IS NULL) AS unparsed_people,
       CAST(sum(people) FILTER (WHERE NOT is_data AND coalesce(suffix(c1, 'y más'), false)) AS BIGINT) AS open_age_people,
       CAST(sum(people) FILTER (WHERE coalesce(c1 = 'Total', false)) AS BIGINT) AS printed_total
FROM lines
GROUP BY file, header_row_no, department_id, department
