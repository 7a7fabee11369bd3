-- repeated_readings: DuckDB statement of the same result, over the tables as views.
WITH r AS (
    SELECT meter_id,
           ts, received_at,
           CAST(timezone('UTC', ts) AS DATE) AS date,
           CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw
    FROM meter_readings
    WHERE meter_id IS NOT NULL
)
SELECT meter_id, ts, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT power_kw) + MAX(CASE WHEN power_kw IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received,
       MAX(power_kw) FILTER (WHERE received_at = last_recv) AS last_power_kw
FROM (SELECT *, MAX(received_at) OVER (PARTITION BY meter_id, ts) AS last_recv FROM r) x
GROUP BY meter_id, ts
HAVING COUNT(*) > 1
