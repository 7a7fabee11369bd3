-- reading_quality_profile: DuckDB statement of the same result, over the tables as views.
WITH per_ts AS (
    SELECT meter_id, ts, COUNT(*) AS n
    FROM meter_readings
    GROUP BY meter_id, ts
),
rep AS (
    SELECT meter_id, SUM(CASE WHEN n > 1 THEN n ELSE 0 END) AS n_repeated_ts
    FROM per_ts
    GROUP BY meter_id
)
SELECT m.meter_id,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE power_kw IS NULL) AS BIGINT) AS n_null,
       CAST(COUNT(*) FILTER (WHERE isnan(power_kw)) AS BIGINT) AS n_nan,
       CAST(COUNT(*) FILTER (WHERE power_kw < 0 AND NOT isnan(power_kw)) AS BIGINT) AS n_negative,
       CAST(COUNT(*) FILTER (WHERE power_kw = 0) AS BIGINT) AS n_zero,
       CAST(ANY_VALUE(rep.n_repeated_ts) AS BIGINT) AS n_repeated_ts,
       MIN(ts) AS first_ts,
       MAX(ts) AS last_ts,
       CAST(COUNT(*) FILTER (WHERE received_at > CAST(CAST(timezone('UTC', ts) AS DATE) + 3 AS TIMESTAMP) AT TIME ZONE 'UTC') AS BIGINT) AS n_late
FROM meter_readings m JOIN rep ON m.meter_id IS NOT DISTINCT FROM rep.meter_id
GROUP BY m.meter_id
