-- DuckDB reference query for department_by_locality, over the raw tables registered as views.
WITH department_build AS (
  SELECT DISTINCT department_id, province_id, upper(translate(department, 'áéíóúÁÉÍÓÚäü', 'aeiouAEIOUau')) AS department
  FROM employment_raw
  UNION
  SELECT 99999::BIGINT, 94::BIGINT, 'ISLAS LEJANAS'
),
province_build AS (
  SELECT DISTINCT province_id, upper(province) AS province FROM employment_raw
),
entries AS (
  SELECT department_id, CASE WHEN p = 'CAPITAL' THEN 'CIUDAD CAPITAL' ELSE p END AS p, d
  FROM (SELECT department_id, regexp_replace(translate(upper(province), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS p, regexp_replace(translate(upper(department), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS d FROM department_build JOIN province_build USING (province_id))
),
listed AS (
  SELECT school_id, locality_code, CASE WHEN p = 'CAPITAL' THEN 'CIUDAD CAPITAL' ELSE p END AS p, d
  FROM (SELECT school_id, locality_code, regexp_replace(translate(upper(province), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS p, regexp_replace(translate(upper(department), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS d FROM registry_editions)
),
named AS (
  SELECT school_id, locality_code, list_distinct(list(department_id)) AS departments
  FROM listed LEFT JOIN entries USING (p, d) GROUP BY school_id, locality_code
),
ballots AS (SELECT school_id, locality_code, unnest(departments) AS department_id FROM named WHERE regexp_replace(locality_code, '\p{Zs}', '', 'g') <> ''),
votes AS (SELECT locality_code, department_id, count(*) AS votes FROM ballots GROUP BY ALL),
voters AS (SELECT locality_code, count(DISTINCT school_id) AS voters FROM ballots GROUP BY ALL),
winners AS (SELECT * FROM votes v WHERE votes = (SELECT max(votes) FROM votes w WHERE w.locality_code = v.locality_code))
SELECT n.school_id, n.locality_code, w.department_id, coalesce(w.votes, 0)::BIGINT AS votes, coalesce(v.voters, 0)::BIGINT AS voters
FROM named n LEFT JOIN winners w USING (locality_code) LEFT JOIN voters v USING (locality_code)
WHERE len(n.departments) = 0
