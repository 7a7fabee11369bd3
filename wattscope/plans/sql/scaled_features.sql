-- scaled_features: DuckDB statement of the same result, over the tables as views.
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
s AS (
    SELECT *,
           CASE WHEN lag(is_active_day) OVER w IS NULL OR lag(is_active_day) OVER w <> is_active_day
                THEN 1 ELSE 0 END AS is_start
    FROM daily
    WINDOW w AS (PARTITION BY meter_id ORDER BY date)
),
s2 AS (
    SELECT *, SUM(is_start) OVER (PARTITION BY meter_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS streak_no
    FROM s
),
streaks AS (
    SELECT meter_id, CAST(streak_no AS INTEGER) AS streak_no, bool_and(is_active_day) AS is_active,
           MIN(date) AS start_date, MAX(date) AS end_date, CAST(COUNT(*) AS BIGINT) AS n_days
    FROM s2
    GROUP BY meter_id, streak_no
),
rg AS (
    SELECT meter_id,
           CAST(COUNT(*) FILTER (WHERE is_active) AS DOUBLE) AS n_runs,
           COALESCE(AVG(n_days) FILTER (WHERE is_active), 0.0) AS mean_run_len,
           CAST(COALESCE(MAX(n_days) FILTER (WHERE is_active), 0) AS DOUBLE) AS max_run_len,
           COALESCE(AVG(n_days) FILTER (WHERE NOT is_active), 0.0) AS mean_gap_len,
           CAST(COALESCE(MAX(n_days) FILTER (WHERE NOT is_active), 0) AS DOUBLE) AS max_gap_len
    FROM streaks
    GROUP BY meter_id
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
),
feat AS (
    SELECT ratios2.meter_id, n_days, n_active_days, active_day_rate, n_runs, mean_run_len, max_run_len, mean_gap_len, max_gap_len, mean_daily_kwh, p95_daily_kwh, cv_daily_kwh, active_rate_weekday, active_rate_weekend, mean_kwh_weekday, mean_kwh_weekend, winter_minus_summer, seasonality_amp, r_global, r_mid, r_summer, r_winter
    FROM ratios2 JOIN rg USING (meter_id)
),
filled AS (
    SELECT meter_id, COALESCE(CASE WHEN isnan(active_day_rate) OR isinf(active_day_rate) THEN NULL ELSE active_day_rate END, 0.0) AS active_day_rate, COALESCE(CASE WHEN isnan(n_runs) OR isinf(n_runs) THEN NULL ELSE n_runs END, 0.0) AS n_runs, COALESCE(CASE WHEN isnan(mean_run_len) OR isinf(mean_run_len) THEN NULL ELSE mean_run_len END, 0.0) AS mean_run_len, COALESCE(CASE WHEN isnan(max_run_len) OR isinf(max_run_len) THEN NULL ELSE max_run_len END, 0.0) AS max_run_len, COALESCE(CASE WHEN isnan(mean_gap_len) OR isinf(mean_gap_len) THEN NULL ELSE mean_gap_len END, 0.0) AS mean_gap_len, COALESCE(CASE WHEN isnan(max_gap_len) OR isinf(max_gap_len) THEN NULL ELSE max_gap_len END, 0.0) AS max_gap_len, COALESCE(CASE WHEN isnan(mean_daily_kwh) OR isinf(mean_daily_kwh) THEN NULL ELSE mean_daily_kwh END, 0.0) AS mean_daily_kwh, COALESCE(CASE WHEN isnan(p95_daily_kwh) OR isinf(p95_daily_kwh) THEN NULL ELSE p95_daily_kwh END, 0.0) AS p95_daily_kwh, COALESCE(CASE WHEN isnan(cv_daily_kwh) OR isinf(cv_daily_kwh) THEN NULL ELSE cv_daily_kwh END, 0.0) AS cv_daily_kwh, COALESCE(CASE WHEN isnan(active_rate_weekday) OR isinf(active_rate_weekday) THEN NULL ELSE active_rate_weekday END, 0.0) AS active_rate_weekday, COALESCE(CASE WHEN isnan(active_rate_weekend) OR isinf(active_rate_weekend) THEN NULL ELSE active_rate_weekend END, 0.0) AS active_rate_weekend, COALESCE(CASE WHEN isnan(mean_kwh_weekday) OR isinf(mean_kwh_weekday) THEN NULL ELSE mean_kwh_weekday END, 0.0) AS mean_kwh_weekday, COALESCE(CASE WHEN isnan(mean_kwh_weekend) OR isinf(mean_kwh_weekend) THEN NULL ELSE mean_kwh_weekend END, 0.0) AS mean_kwh_weekend, COALESCE(CASE WHEN isnan(winter_minus_summer) OR isinf(winter_minus_summer) THEN NULL ELSE winter_minus_summer END, 0.0) AS winter_minus_summer, COALESCE(CASE WHEN isnan(seasonality_amp) OR isinf(seasonality_amp) THEN NULL ELSE seasonality_amp END, 0.0) AS seasonality_amp, COALESCE(CASE WHEN isnan(r_global) OR isinf(r_global) THEN NULL ELSE r_global END, 0.0) AS r_global, COALESCE(CASE WHEN isnan(r_mid) OR isinf(r_mid) THEN NULL ELSE r_mid END, 0.0) AS r_mid, COALESCE(CASE WHEN isnan(r_summer) OR isinf(r_summer) THEN NULL ELSE r_summer END, 0.0) AS r_summer, COALESCE(CASE WHEN isnan(r_winter) OR isinf(r_winter) THEN NULL ELSE r_winter END, 0.0) AS r_winter
    FROM feat
),
st AS (
    SELECT AVG(active_day_rate) AS m_active_day_rate, stddev_pop(active_day_rate) AS s_active_day_rate, MAX(ABS(active_day_rate)) AS a_active_day_rate, AVG(n_runs) AS m_n_runs, stddev_pop(n_runs) AS s_n_runs, MAX(ABS(n_runs)) AS a_n_runs, AVG(mean_run_len) AS m_mean_run_len, stddev_pop(mean_run_len) AS s_mean_run_len, MAX(ABS(mean_run_len)) AS a_mean_run_len, AVG(max_run_len) AS m_max_run_len, stddev_pop(max_run_len) AS s_max_run_len, MAX(ABS(max_run_len)) AS a_max_run_len, AVG(mean_gap_len) AS m_mean_gap_len, stddev_pop(mean_gap_len) AS s_mean_gap_len, MAX(ABS(mean_gap_len)) AS a_mean_gap_len, AVG(max_gap_len) AS m_max_gap_len, stddev_pop(max_gap_len) AS s_max_gap_len, MAX(ABS(max_gap_len)) AS a_max_gap_len, AVG(mean_daily_kwh) AS m_mean_daily_kwh, stddev_pop(mean_daily_kwh) AS s_mean_daily_kwh, MAX(ABS(mean_daily_kwh)) AS a_mean_daily_kwh, AVG(p95_daily_kwh) AS m_p95_daily_kwh, stddev_pop(p95_daily_kwh) AS s_p95_daily_kwh, MAX(ABS(p95_daily_kwh)) AS a_p95_daily_kwh, AVG(cv_daily_kwh) AS m_cv_daily_kwh, stddev_pop(cv_daily_kwh) AS s_cv_daily_kwh, MAX(ABS(cv_daily_kwh)) AS a_cv_daily_kwh, AVG(active_rate_weekday) AS m_active_rate_weekday, stddev_pop(active_rate_weekday) AS s_active_rate_weekday, MAX(ABS(active_rate_weekday)) AS a_active_rate_weekday, AVG(active_rate_weekend) AS m_active_rate_weekend, stddev_pop(active_rate_weekend) AS s_active_rate_weekend, MAX(ABS(active_rate_weekend)) AS a_active_rate_weekend, AVG(mean_kwh_weekday) AS m_mean_kwh_weekday, stddev_pop(mean_kwh_weekday) AS s_mean_kwh_weekday, MAX(ABS(mean_kwh_weekday)) AS a_mean_kwh_weekday, AVG(mean_kwh_weekend) AS m_mean_kwh_weekend, stddev_pop(mean_kwh_weekend) AS s_mean_kwh_weekend, MAX(ABS(mean_kwh_weekend)) AS a_mean_kwh_weekend, AVG(winter_minus_summer) AS m_winter_minus_summer, stddev_pop(winter_minus_summer) AS s_winter_minus_summer, MAX(ABS(winter_minus_summer)) AS a_winter_minus_summer, AVG(seasonality_amp) AS m_seasonality_amp, stddev_pop(seasonality_amp) AS s_seasonality_amp, MAX(ABS(seasonality_amp)) AS a_seasonality_amp, AVG(r_global) AS m_r_global, stddev_pop(r_global) AS s_r_global, MAX(ABS(r_global)) AS a_r_global, AVG(r_mid) AS m_r_mid, stddev_pop(r_mid) AS s_r_mid, MAX(ABS(r_mid)) AS a_r_mid, AVG(r_summer) AS m_r_summer, stddev_pop(r_summer) AS s_r_summer, MAX(ABS(r_summer)) AS a_r_summer, AVG(r_winter) AS m_r_winter, stddev_pop(r_winter) AS s_r_winter, MAX(ABS(r_winter)) AS a_r_winter
    FROM filled
)
SELECT meter_id, CASE WHEN s_active_day_rate = 0 OR s_active_day_rate <= 1e-12 * a_active_day_rate THEN 0.0 ELSE (active_day_rate - m_active_day_rate) / s_active_day_rate END AS active_day_rate, CASE WHEN s_n_runs = 0 OR s_n_runs <= 1e-12 * a_n_runs THEN 0.0 ELSE (n_runs - m_n_runs) / s_n_runs END AS n_runs, CASE WHEN s_mean_run_len = 0 OR s_mean_run_len <= 1e-12 * a_mean_run_len THEN 0.0 ELSE (mean_run_len - m_mean_run_len) / s_mean_run_len END AS mean_run_len, CASE WHEN s_max_run_len = 0 OR s_max_run_len <= 1e-12 * a_max_run_len THEN 0.0 ELSE (max_run_len - m_max_run_len) / s_max_run_len END AS max_run_len, CASE WHEN s_mean_gap_len = 0 OR s_mean_gap_len <= 1e-12 * a_mean_gap_len THEN 0.0 ELSE (mean_gap_len - m_mean_gap_len) / s_mean_gap_len END AS mean_gap_len, CASE WHEN s_max_gap_len = 0 OR s_max_gap_len <= 1e-12 * a_max_gap_len THEN 0.0 ELSE (max_gap_len - m_max_gap_len) / s_max_gap_len END AS max_gap_len, CASE WHEN s_mean_daily_kwh = 0 OR s_mean_daily_kwh <= 1e-12 * a_mean_daily_kwh THEN 0.0 ELSE (mean_daily_kwh - m_mean_daily_kwh) / s_mean_daily_kwh END AS mean_daily_kwh, CASE WHEN s_p95_daily_kwh = 0 OR s_p95_daily_kwh <= 1e-12 * a_p95_daily_kwh THEN 0.0 ELSE (p95_daily_kwh - m_p95_daily_kwh) / s_p95_daily_kwh END AS p95_daily_kwh, CASE WHEN s_cv_daily_kwh = 0 OR s_cv_daily_kwh <= 1e-12 * a_cv_daily_kwh THEN 0.0 ELSE (cv_daily_kwh - m_cv_daily_kwh) / s_cv_daily_kwh END AS cv_daily_kwh, CASE WHEN s_active_rate_weekday = 0 OR s_active_rate_weekday <= 1e-12 * a_active_rate_weekday THEN 0.0 ELSE (active_rate_weekday - m_active_rate_weekday) / s_active_rate_weekday END AS active_rate_weekday, CASE WHEN s_active_rate_weekend = 0 OR s_active_rate_weekend <= 1e-12 * a_active_rate_weekend THEN 0.0 ELSE (active_rate_weekend - m_active_rate_weekend) / s_active_rate_weekend END AS active_rate_weekend, CASE WHEN s_mean_kwh_weekday = 0 OR s_mean_kwh_weekday <= 1e-12 * a_mean_kwh_weekday THEN 0.0 ELSE (mean_kwh_weekday - m_mean_kwh_weekday) / s_mean_kwh_weekday END AS mean_kwh_weekday, CASE WHEN s_mean_kwh_weekend = 0 OR s_mean_kwh_weekend <= 1e-12 * a_mean_kwh_weekend THEN 0.0 ELSE (mean_kwh_weekend - m_mean_kwh_weekend) / s_mean_kwh_weekend END AS mean_kwh_weekend, CASE WHEN s_winter_minus_summer = 0 OR s_winter_minus_summer <= 1e-12 * a_winter_minus_summer THEN 0.0 ELSE (winter_minus_summer - m_winter_minus_summer) / s_winter_minus_summer END AS winter_minus_summer, CASE WHEN s_seasonality_amp = 0 OR s_seasonality_amp <= 1e-12 * a_seasonality_amp THEN 0.0 ELSE (seasonality_amp - m_seasonality_amp) / s_seasonality_amp END AS seasonality_amp, CASE WHEN s_r_global = 0 OR s_r_global <= 1e-12 * a_r_global THEN 0.0 ELSE (r_global - m_r_global) / s_r_global END AS r_global, CASE WHEN s_r_mid = 0 OR s_r_mid <= 1e-12 * a_r_mid THEN 0.0 ELSE (r_mid - m_r_mid) / s_r_mid END AS r_mid, CASE WHEN s_r_summer = 0 OR s_r_summer <= 1e-12 * a_r_summer THEN 0.0 ELSE (r_summer - m_r_summer) / s_r_summer END AS r_summer, CASE WHEN s_r_winter = 0 OR s_r_winter <= 1e-12 * a_r_winter THEN 0.0 ELSE (r_winter - m_r_winter) / s_r_winter END AS r_winter FROM filled, st
