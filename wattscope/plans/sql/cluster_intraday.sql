-- cluster_intraday: DuckDB statement of the same result, over the tables as views.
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
SELECT cluster, hh_index, printf('%02d:%02d', (hh_index * 30) // 60, (hh_index * 30) % 60) AS clock,
       CAST(SUM(CAST(power_kw AS DECIMAL(18, 6))) AS DOUBLE) / COUNT(power_kw) AS mean_kw,
       CAST(COUNT(*) AS BIGINT) AS n_readings
FROM (SELECT r.*, CAST((hour(timezone('UTC', ts)) * 60 + minute(timezone('UTC', ts))) // 30 AS INTEGER) AS hh_index FROM r) x JOIN asg USING (meter_id)
GROUP BY cluster, hh_index
