-- DuckDB reference query for school_history, over the raw tables registered as views.
WITH states AS (
  SELECT DISTINCT edition, school_id,
         nullif(regexp_replace(translate(upper(name), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS name,
         nullif(regexp_replace(translate(upper(sector), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS sector,
         nullif(regexp_replace(translate(upper(province), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS province,
         nullif(regexp_replace(translate(upper(department), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS department,
         nullif(regexp_replace(translate(upper(setting), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS setting,
         nullif(regexp_replace(translate(upper(locality_code), 'ÁÉÍÓÚÄÜ', 'AEIOUAU'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS locality_code,
         CASE WHEN len(list_filter(levels, lambda x: x IS NOT NULL)) > 0 THEN list_sort(list_distinct(levels)) END AS levels
  FROM registry_editions
),
years AS (SELECT edition, row_number() OVER (ORDER BY edition) AS year FROM (SELECT DISTINCT edition FROM registry_editions)),
-- A run starts where the year before lacks the state, and goes on to the next year without it.
listed AS (SELECT * FROM states JOIN years USING (edition)),
starts AS (
  SELECT a.* FROM listed a WHERE NOT EXISTS (
    SELECT 1 FROM listed b WHERE b.year = a.year - 1 AND b.school_id IS NOT DISTINCT FROM a.school_id
      AND (b.name, b.sector, b.province, b.department, b.setting, b.locality_code, b.levels)
          IS NOT DISTINCT FROM (a.name, a.sector, a.province, a.department, a.setting, a.locality_code, a.levels))
),
ends AS (
  SELECT a.* FROM listed a WHERE NOT EXISTS (
    SELECT 1 FROM listed b WHERE b.year = a.year + 1 AND b.school_id IS NOT DISTINCT FROM a.school_id
      AND (b.name, b.sector, b.province, b.department, b.setting, b.locality_code, b.levels)
          IS NOT DISTINCT FROM (a.name, a.sector, a.province, a.department, a.setting, a.locality_code, a.levels))
)
SELECT s.school_id, s.name, s.sector, s.province, s.department, s.setting, s.locality_code, s.levels,
       s.edition AS first_edition, min(e.edition) AS last_edition, min(e.year) = (SELECT max(year) FROM years) AS current
FROM starts s JOIN ends e ON e.year >= s.year AND e.school_id IS NOT DISTINCT FROM s.school_id
  AND (e.name, e.sector, e.province, e.department, e.setting, e.locality_code, e.levels)
      IS NOT DISTINCT FROM (s.name, s.sector, s.province, s.department, s.setting, s.locality_code, s.levels)
GROUP BY ALL
