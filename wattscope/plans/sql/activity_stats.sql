-- activity_stats: DuckDB statement of the same result, over the tables as views.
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
),
act0 AS (
    SELECT meter_id,
           CAST(COUNT(*) AS BIGINT) AS n_days,
           CAST(COUNT(*) FILTER (WHERE is_active_day) AS BIGINT) AS n_active_days,
           AVG(CASE WHEN is_active_day THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS active_day_rate,
           CAST(SUM(CAST(daily_kwh AS DECIMAL(22, 10))) AS DOUBLE) / COUNT(daily_kwh) AS mean_daily_kwh,
           list_sort(list(daily_kwh)) AS s_all,
           stddev_samp(daily_kwh) AS sd_daily_kwh,
           AVG(CASE WHEN NOT is_weekend THEN CASE WHEN is_active_day THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END END) AS active_rate_weekday,
           AVG(CASE WHEN is_weekend THEN CASE WHEN is_active_day THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END END) AS active_rate_weekend,
           CAST(SUM(CAST(CASE WHEN NOT is_weekend THEN daily_kwh END AS DECIMAL(22, 10))) AS DOUBLE) / COUNT(CASE WHEN NOT is_weekend THEN daily_kwh END) AS mean_kwh_weekday,
           CAST(SUM(CAST(CASE WHEN is_weekend THEN daily_kwh END AS DECIMAL(22, 10))) AS DOUBLE) / COUNT(CASE WHEN is_weekend THEN daily_kwh END) AS mean_kwh_weekend,
           CAST(SUM(CAST(CASE WHEN season = 'winter' THEN daily_kwh END AS DECIMAL(22, 10))) AS DOUBLE) / COUNT(CASE WHEN season = 'winter' THEN daily_kwh END) AS winter_kwh,
           CAST(SUM(CAST(CASE WHEN season = 'summer' THEN daily_kwh END AS DECIMAL(22, 10))) AS DOUBLE) / COUNT(CASE WHEN season = 'summer' THEN daily_kwh END) AS summer_kwh,
           CAST(SUM(CAST(CASE WHEN season = 'mid' THEN daily_kwh END AS DECIMAL(22, 10))) AS DOUBLE) / COUNT(CASE WHEN season = 'mid' THEN daily_kwh END) AS mid_kwh,
           CAST(SUM(CAST(daily_kwh AS DECIMAL(22, 10))) AS DOUBLE) / COUNT(daily_kwh) AS mean_daily_kwh_global
    FROM daily
    GROUP BY meter_id
),
act1 AS (
    SELECT *, CAST(n_days - 1 AS DOUBLE) * 0.95::DOUBLE AS pos FROM act0
),
act AS (
    SELECT * EXCLUDE (s_all, pos, sd_daily_kwh),
           CASE WHEN floor(pos) = ceil(pos) OR s_all[CAST(floor(pos) AS BIGINT) + 1] = s_all[CAST(ceil(pos) AS BIGINT) + 1]
                THEN s_all[CAST(floor(pos) AS BIGINT) + 1]
                ELSE (ceil(pos) - pos) * s_all[CAST(floor(pos) AS BIGINT) + 1]
                     + (pos - floor(pos)) * s_all[CAST(ceil(pos) AS BIGINT) + 1] END AS p95_daily_kwh,
           CASE WHEN mean_daily_kwh = 0 THEN NULL ELSE sd_daily_kwh / mean_daily_kwh END AS cv_daily_kwh
    FROM act1
),
pres AS (
    SELECT bool_or(winter_kwh IS NOT NULL) AS has_winter,
           bool_or(summer_kwh IS NOT NULL) AS has_summer,
           bool_or(mid_kwh IS NOT NULL) AS has_mid
    FROM act
),
ratios AS (
    SELECT act.*,
           1.0::DOUBLE AS r_global,
           CASE WHEN pres.has_mid THEN mid_kwh / (mean_daily_kwh_global + 1e-9) ELSE 0.0 END AS r_mid,
           CASE WHEN pres.has_summer THEN summer_kwh / (mean_daily_kwh_global + 1e-9) ELSE 0.0 END AS r_summer,
           CASE WHEN pres.has_winter THEN winter_kwh / (mean_daily_kwh_global + 1e-9) ELSE 0.0 END AS r_winter
    FROM act, pres
),
ratios2 AS (
    SELECT *,
           r_winter - r_summer AS winter_minus_summer,
           list_max([r_mid, r_summer, r_winter]) - list_min([r_mid, r_summer, r_winter]) AS seasonality_amp
    FROM ratios
)
SELECT meter_id, n_days, n_active_days, active_day_rate, mean_daily_kwh, p95_daily_kwh, cv_daily_kwh FROM act
