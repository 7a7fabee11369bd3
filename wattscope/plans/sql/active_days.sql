-- active_days: DuckDB statement of the same result, over the tables as views.
WITH r AS (
    SELECT meter_id,
           ts,
           CAST(timezone('UTC', ts) AS DATE) AS date,
           CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw
    FROM meter_readings
    WHERE meter_id IS NOT NULL
),
d AS (
    SELECT meter_id, date,
           COALESCE(CAST(SUM(CAST(power_kw AS DECIMAL(18, 6))) * 0.5 AS DOUBLE), 0.0) AS daily_kwh,
           CAST(SUM(CAST(power_kw AS DECIMAL(18, 6))) AS DOUBLE) / COUNT(power_kw) AS daily_mean_kw,
           MAX(power_kw) AS daily_max_kw,
           CAST(COUNT(*) AS BIGINT) AS n_steps
    FROM r
    GROUP BY meter_id, date
),
th0 AS (
    SELECT meter_id,
           CAST(COUNT(*) FILTER (WHERE daily_kwh > 0) AS BIGINT) AS n_positive_days,
           list_sort(list(daily_kwh) FILTER (WHERE daily_kwh > 0)) AS s
    FROM d
    GROUP BY meter_id
),
th1 AS (
    SELECT *, CAST(n_positive_days - 1 AS DOUBLE) * 0.2::DOUBLE AS pos FROM th0
),
th AS (
    SELECT meter_id, n_positive_days,
           CASE WHEN n_positive_days = 0 THEN NULL
                WHEN floor(pos) = ceil(pos) OR s[CAST(floor(pos) AS BIGINT) + 1] = s[CAST(ceil(pos) AS BIGINT) + 1]
                THEN s[CAST(floor(pos) AS BIGINT) + 1]
                ELSE (ceil(pos) - pos) * s[CAST(floor(pos) AS BIGINT) + 1]
                     + (pos - floor(pos)) * s[CAST(ceil(pos) AS BIGINT) + 1] END AS th_pdl
    FROM th1
),
daily AS (
    SELECT d.*, th.th_pdl,
           COALESCE(d.daily_kwh >= th.th_pdl, FALSE) AS is_active_day,
           CAST(month(d.date) AS INTEGER) AS month,
           CASE WHEN month(d.date) IN (12, 1, 2) THEN 'winter'
                WHEN month(d.date) IN (6, 7, 8) THEN 'summer'
                ELSE 'mid' END AS season,
           CAST(isodow(d.date) >= 6 AS BOOLEAN) AS is_weekend
    FROM d JOIN th USING (meter_id)
)
SELECT meter_id, date, daily_kwh, th_pdl, is_active_day, month, season FROM daily
