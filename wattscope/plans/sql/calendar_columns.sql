-- calendar_columns: DuckDB statement of the same result, over the tables as views.
SELECT meter_id,
       ts,
       CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw,
       CAST(timezone('UTC', ts) AS DATE) AS date,
       CAST(hour(timezone('UTC', ts)) AS DOUBLE) + minute(timezone('UTC', ts)) / 60.0 AS hour,
       CAST(isodow(timezone('UTC', ts)) - 1 AS INTEGER) AS dow,
       isodow(timezone('UTC', ts)) >= 6 AS is_weekend,
       CAST((hour(timezone('UTC', ts)) * 60 + minute(timezone('UTC', ts))) // 30 AS INTEGER) AS hh_index
FROM meter_readings
