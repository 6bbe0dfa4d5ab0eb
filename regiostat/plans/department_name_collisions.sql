-- DuckDB reference query for department_name_collisions, over the raw tables registered as views.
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
)
SELECT province, department, count(DISTINCT department_id)::BIGINT AS ids FROM entries GROUP BY province, department HAVING count(DISTINCT department_id) > 1
