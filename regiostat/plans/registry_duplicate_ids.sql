-- DuckDB reference query for registry_duplicate_ids, over the raw tables registered as views.
WITH lines AS (
  SELECT file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM registry_lines
),
header_fields AS (
  SELECT file, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                            THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS labels
  FROM lines WHERE line_no = 7
),
header_positions AS (
  SELECT file,
         list_position(labels, 'Cueanexo') AS pos_school_id,
         list_position(labels, 'Nombre') AS pos_name,
         list_position(labels, 'Sector') AS pos_sector,
         list_position(labels, 'Jurisdicción') AS pos_province,
         list_position(labels, 'Departamento') AS pos_department,
         list_position(labels, 'Ámbito') AS pos_setting,
         list_position(labels, 'Domicilio') AS pos_address,
         list_position(labels, 'C. P.') AS pos_postal_code,
         list_position(labels, 'Código de localidad') AS pos_locality_code,
         list_position(labels, 'Localidad') AS pos_locality,
         list_position(labels, 'Código de área') AS pos_area_code,
         list_position(labels, 'Teléfono') AS pos_phone,
         list_position(labels, 'Mail') AS pos_email,
         list_position(labels, 'Nivel inicial - Jardín maternal') AS pos_level_1,
         list_position(labels, 'Nivel inicial - Jardín de infantes') AS pos_level_2,
         list_position(labels, 'Primario') AS pos_level_3,
         list_position(labels, 'Secundario') AS pos_level_4,
         list_position(labels, 'Secundario - INET') AS pos_level_5,
         list_position(labels, 'SNU') AS pos_level_6,
         list_position(labels, 'SNU - INET') AS pos_level_7
  FROM header_fields
),
records AS (
  SELECT file, line_no, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                            THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS fields
  FROM lines WHERE line_no > 7 AND line <> ''
),
registry_parse AS (
  SELECT r.file, r.line_no,
         CASE WHEN coalesce(h.pos_school_id, 0) > 0 THEN r.fields[h.pos_school_id] END AS school_id,
         CASE WHEN coalesce(h.pos_name, 0) > 0 THEN r.fields[h.pos_name] END AS name,
         CASE WHEN coalesce(h.pos_sector, 0) > 0 THEN r.fields[h.pos_sector] END AS sector,
         CASE WHEN coalesce(h.pos_province, 0) > 0 THEN r.fields[h.pos_province] END AS province,
         CASE WHEN coalesce(h.pos_department, 0) > 0 THEN r.fields[h.pos_department] END AS department,
         CASE WHEN coalesce(h.pos_setting, 0) > 0 THEN r.fields[h.pos_setting] END AS setting,
         CASE WHEN coalesce(h.pos_address, 0) > 0 THEN r.fields[h.pos_address] END AS address,
         CASE WHEN coalesce(h.pos_postal_code, 0) > 0 THEN r.fields[h.pos_postal_code] END AS postal_code,
         CASE WHEN coalesce(h.pos_locality_code, 0) > 0 THEN r.fields[h.pos_locality_code] END AS locality_code,
         CASE WHEN coalesce(h.pos_locality, 0) > 0 THEN r.fields[h.pos_locality] END AS locality,
         CASE WHEN coalesce(h.pos_area_code, 0) > 0 THEN r.fields[h.pos_area_code] END AS area_code,
         CASE WHEN coalesce(h.pos_phone, 0) > 0 THEN r.fields[h.pos_phone] END AS phone,
         CASE WHEN coalesce(h.pos_email, 0) > 0 THEN r.fields[h.pos_email] END AS email,
         CASE WHEN coalesce(h.pos_level_1, 0) > 0 THEN r.fields[h.pos_level_1] END AS level_1,
         CASE WHEN coalesce(h.pos_level_2, 0) > 0 THEN r.fields[h.pos_level_2] END AS level_2,
         CASE WHEN coalesce(h.pos_level_3, 0) > 0 THEN r.fields[h.pos_level_3] END AS level_3,
         CASE WHEN coalesce(h.pos_level_4, 0) > 0 THEN r.fields[h.pos_level_4] END AS level_4,
         CASE WHEN coalesce(h.pos_level_5, 0) > 0 THEN r.fields[h.pos_level_5] END AS level_5,
         CASE WHEN coalesce(h.pos_level_6, 0) > 0 THEN r.fields[h.pos_level_6] END AS level_6,
         CASE WHEN coalesce(h.pos_level_7, 0) > 0 THEN r.fields[h.pos_level_7] END AS level_7
  FROM records r JOIN header_positions h ON r.file = h.file
)
, parsed_records AS (SELECT school_id, name, sector, province, department, setting, address, postal_code, locality_code, locality, area_code, phone, email, level_1, level_2, level_3, level_4, level_5, level_6, level_7 FROM registry_parse)
SELECT t.school_id, t.rows, d.distinct_rows
FROM (SELECT school_id, count(*)::BIGINT AS rows FROM parsed_records GROUP BY school_id HAVING count(*) > 1) t
JOIN (SELECT school_id, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM parsed_records) w GROUP BY school_id) d
  ON t.school_id = d.school_id
