-- arrival_delay_profile: DuckDB statement of the same result, over the tables as views.
WITH r AS (
    SELECT meter_id,
           CAST(timezone('UTC', ts) AS DATE) AS day,
           CAST(floor((epoch_us(received_at) - epoch_us(CAST(CAST(timezone('UTC', ts) AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400000000) AS INTEGER) AS delay_days
    FROM meter_readings
    WHERE meter_id IS NOT NULL
),
per_day AS (
    SELECT delay_days, meter_id, day, COUNT(*) AS n FROM r GROUP BY delay_days, meter_id, day
)
SELECT delay_days, CAST(SUM(n) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_meter_days
FROM per_day GROUP BY delay_days
