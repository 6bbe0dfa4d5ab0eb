-- DuckDB reference query for school_level_build, over the raw tables registered as views.
WITH school_level_build AS (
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
)
SELECT * FROM school_level_build
