-- DuckDB reference query for school_build, over the raw tables registered as views.
SELECT school_id, name, sector, email, phone, area_code FROM school_raw
