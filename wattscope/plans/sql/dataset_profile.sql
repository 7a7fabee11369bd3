-- dataset_profile: DuckDB statement of the same result, over the tables as views.
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT meter_id) AS BIGINT) AS n_meters
FROM meter_readings
