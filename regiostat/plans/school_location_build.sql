-- DuckDB reference query for school_location_build, over the raw tables registered as views.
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
)
SELECT * FROM school_location_build
