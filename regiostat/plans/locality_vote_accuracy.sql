-- DuckDB reference query for locality_vote_accuracy, over the raw tables registered as views.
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
tested AS (SELECT school_id, locality_code, departments[1] AS hidden FROM named WHERE len(departments) = 1 AND regexp_replace(locality_code, '\p{Zs}', '', 'g') <> ''),
-- Every tested school on its own, with the votes of all others there.
others AS (
  SELECT t.school_id, t.locality_code, t.hidden, b.department_id, count(*) AS votes
  FROM tested t JOIN ballots b ON b.locality_code = t.locality_code AND b.school_id <> t.school_id
  GROUP BY ALL
),
judged AS (
  SELECT t.school_id, t.locality_code, t.hidden,
         coalesce(max(CASE WHEN o.department_id = t.hidden THEN votes END), 0) AS own,
         coalesce(max(CASE WHEN o.department_id <> t.hidden THEN votes END), 0) AS rest
  FROM tested t LEFT JOIN others o ON o.school_id = t.school_id AND o.locality_code = t.locality_code
  GROUP BY ALL
),
sums AS (
  SELECT province_id, count(*) AS tested, count_if(own > rest) AS "right", count_if(own = rest AND own > 0) AS tied,
         count_if(own < rest) AS wrong, count_if(own = 0 AND rest = 0) AS silent
  FROM judged JOIN (SELECT DISTINCT department_id, province_id FROM department_build) d ON d.department_id = hidden
  GROUP BY province_id
)
SELECT province_id, tested::BIGINT AS tested, "right"::BIGINT AS "right", tied::BIGINT AS tied, wrong::BIGINT AS wrong, silent::BIGINT AS silent,
       "right"::DOUBLE / nullif(tested - silent, 0) AS accuracy
FROM sums
