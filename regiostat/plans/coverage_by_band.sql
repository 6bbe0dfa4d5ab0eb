-- DuckDB reference query for coverage_by_band, over the raw tables registered as views.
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
entries AS (
  SELECT c.department_id,
         CASE WHEN c.province = 'CAPITAL' THEN 'CIUDAD CAPITAL' ELSE c.province END AS province,
         c.department
  FROM catalogue c
),
overrides(name, override_id) AS (
  VALUES ('GRAL. DEL ÑIRE', 6001::BIGINT), ('CNEL. HONDO', 14001::BIGINT), ('DR. ALEGRE', 22001::BIGINT),
         ('PTE. DORADO', 38001::BIGINT), ('1§ DE PEÑAS', 50001::BIGINT), ('ISLAS LEJANAS', 99999::BIGINT)
),
school_resolved AS (
  SELECT s.*, COALESCE(e.department_id, o.override_id) AS resolved_id
  FROM school_raw s
  LEFT JOIN entries e
    ON upper(translate(s.department, 'áéíóúÁÉÍÓÚäü', 'aeiouAEIOUau')) = e.department
   AND upper(translate(s.province, 'áéíóúÁÉÍÓÚäü', 'aeiouAEIOUau')) = e.province
  LEFT JOIN overrides o ON e.department_id IS NULL AND s.department = o.name
),
school_location_build AS (
  SELECT school_id, resolved_id AS department_id, setting, address, postal_code, locality FROM school_resolved
),
school_level_build AS (
  SELECT DISTINCT school_id, level_id FROM (
    SELECT school_id, 1::BIGINT AS level_id, level_1 AS flag FROM school_raw
    UNION ALL SELECT school_id, 2::BIGINT AS level_id, level_2 AS flag FROM school_raw
    UNION ALL SELECT school_id, 3::BIGINT AS level_id, level_3 AS flag FROM school_raw
    UNION ALL SELECT school_id, 4::BIGINT AS level_id, level_4 AS flag FROM school_raw
    UNION ALL SELECT school_id, 5::BIGINT AS level_id, level_5 AS flag FROM school_raw
    UNION ALL SELECT school_id, 6::BIGINT AS level_id, level_6 AS flag FROM school_raw
    UNION ALL SELECT school_id, 7::BIGINT AS level_id, level_7 AS flag FROM school_raw
  ) flags
  WHERE flag IS NOT NULL AND regexp_replace(flag, '^\p{Zs}+|\p{Zs}+$', '', 'g') <> ''
),
level(level_id, modality, level) AS (
  VALUES (1::BIGINT, 'Común', 'Nivel inicial - Jardín maternal'),
         (2::BIGINT, 'Común', 'Nivel inicial - Jardín de infantes'),
         (3::BIGINT, 'Común', 'Primario'),
         (4::BIGINT, 'Común', 'Secundario'),
         (5::BIGINT, 'Común', 'Secundario - INET'),
         (6::BIGINT, 'Común', 'SNU'),
         (7::BIGINT, 'Común', 'SNU - INET')
),
offer AS (
  SELECT l.department_id,
         count(CASE WHEN strpos(lv.level, 'Jardín') > 0 THEN 1 END) AS kindergarten_offerings,
         count(CASE WHEN strpos(lv.level, 'Primario') > 0 THEN 1 END) AS primary_offerings,
         count(CASE WHEN strpos(lv.level, 'Secundario') > 0 THEN 1 END) AS secondary_offerings,
         count(CASE WHEN strpos(lv.level, 'SNU') > 0 THEN 1 END) AS tertiary_offerings
  FROM school_location_build l
  JOIN school_level_build sl ON l.school_id = sl.school_id
  JOIN level lv ON sl.level_id = lv.level_id
  GROUP BY l.department_id
),
cells AS (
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
pop_bands AS (
  SELECT department_id,
         sum(CASE WHEN age BETWEEN 2 AND 5 THEN people ELSE 0 END) AS kindergarten_population,
         sum(CASE WHEN age BETWEEN 6 AND 11 THEN people ELSE 0 END) AS primary_population,
         sum(CASE WHEN age BETWEEN 12 AND 17 THEN people ELSE 0 END) AS secondary_population,
         sum(CASE WHEN age BETWEEN 18 AND 21 THEN people ELSE 0 END) AS tertiary_population
  FROM population_build GROUP BY department_id
),
education_coverage AS (
  SELECT c.province, c.department,
         o.kindergarten_offerings::BIGINT AS kindergarten_offerings, p.kindergarten_population::BIGINT AS kindergarten_population,
         o.primary_offerings::BIGINT AS primary_offerings, p.primary_population::BIGINT AS primary_population,
         o.secondary_offerings::BIGINT AS secondary_offerings, p.secondary_population::BIGINT AS secondary_population,
         o.tertiary_offerings::BIGINT AS tertiary_offerings, p.tertiary_population::BIGINT AS tertiary_population
  FROM catalogue c
  JOIN offer o ON c.department_id = o.department_id
  JOIN pop_bands p ON c.department_id = p.department_id
  WHERE p.kindergarten_population IS NOT NULL
)
SELECT province, department, 'kindergarten' AS band, kindergarten_population AS population, kindergarten_offerings AS offerings FROM education_coverage
UNION ALL SELECT province, department, 'primary', primary_population, primary_offerings FROM education_coverage
UNION ALL SELECT province, department, 'secondary', secondary_population, secondary_offerings FROM education_coverage
UNION ALL SELECT province, department, 'tertiary', tertiary_population, tertiary_offerings FROM education_coverage
