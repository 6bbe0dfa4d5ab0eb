-- DuckDB reference query for school_duplicate_ids, over the raw tables registered as views.
SELECT t.school_id, t.rows, d.distinct_rows
FROM (SELECT school_id, count(*)::BIGINT AS rows FROM school_raw GROUP BY school_id HAVING count(*) > 1) t
JOIN (SELECT school_id, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM school_raw) w GROUP BY school_id) d
  ON t.school_id = d.school_id
