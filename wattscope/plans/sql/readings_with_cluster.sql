-- readings_with_cluster: DuckDB statement of the same result, over the tables as views.
WITH r AS (
    SELECT meter_id,
           ts,
           CAST(timezone('UTC', ts) AS DATE) AS date,
           CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw
    FROM meter_readings
    WHERE meter_id IS NOT NULL
),
asg AS (
    SELECT DISTINCT id AS meter_id, cluster FROM meter_labels
)
SELECT r.meter_id, r.ts, r.power_kw, CAST((hour(timezone('UTC', ts)) * 60 + minute(timezone('UTC', ts))) // 30 AS INTEGER) AS hh_index, asg.cluster FROM r LEFT JOIN asg USING (meter_id)
