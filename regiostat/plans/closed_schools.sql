-- Schools missing from the newest edition, as last listed.
WITH newest AS (SELECT max(edition) AS edition FROM registry_editions),
gone AS (
  SELECT * FROM registry_editions AS e
  WHERE NOT EXISTS (SELECT 1 FROM registry_editions AS n, newest WHERE n.edition = newest.edition AND n.school_id = e.school_id)
),
placed AS (
  SELECT *,
    row_number() OVER (PARTITION BY school_id ORDER BY edition DESC, name DESC, province DESC, sector DESC, department DESC NULLS LAST) AS place,
    min(edition) OVER (PARTITION BY school_id) AS first_edition
  FROM gone
)
SELECT school_id, name, province, sector, department, first_edition, edition AS last_edition,
  (SELECT count(DISTINCT g.edition) FROM gone AS g WHERE g.school_id = placed.school_id) AS editions
FROM placed WHERE place = 1
