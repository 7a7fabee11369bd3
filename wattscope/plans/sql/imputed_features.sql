-- imputed_features: DuckDB statement of the same result, over the tables as views.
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
lists AS (
    SELECT list_sort(list(active_day_rate) FILTER (WHERE active_day_rate IS NOT NULL AND NOT isnan(active_day_rate) AND NOT isinf(active_day_rate))) AS l_active_day_rate, list_sort(list(n_runs) FILTER (WHERE n_runs IS NOT NULL AND NOT isnan(n_runs) AND NOT isinf(n_runs))) AS l_n_runs, list_sort(list(mean_run_len) FILTER (WHERE mean_run_len IS NOT NULL AND NOT isnan(mean_run_len) AND NOT isinf(mean_run_len))) AS l_mean_run_len, list_sort(list(max_run_len) FILTER (WHERE max_run_len IS NOT NULL AND NOT isnan(max_run_len) AND NOT isinf(max_run_len))) AS l_max_run_len, list_sort(list(mean_gap_len) FILTER (WHERE mean_gap_len IS NOT NULL AND NOT isnan(mean_gap_len) AND NOT isinf(mean_gap_len))) AS l_mean_gap_len, list_sort(list(max_gap_len) FILTER (WHERE max_gap_len IS NOT NULL AND NOT isnan(max_gap_len) AND NOT isinf(max_gap_len))) AS l_max_gap_len, list_sort(list(mean_daily_kwh) FILTER (WHERE mean_daily_kwh IS NOT NULL AND NOT isnan(mean_daily_kwh) AND NOT isinf(mean_daily_kwh))) AS l_mean_daily_kwh, list_sort(list(p95_daily_kwh) FILTER (WHERE p95_daily_kwh IS NOT NULL AND NOT isnan(p95_daily_kwh) AND NOT isinf(p95_daily_kwh))) AS l_p95_daily_kwh, list_sort(list(cv_daily_kwh) FILTER (WHERE cv_daily_kwh IS NOT NULL AND NOT isnan(cv_daily_kwh) AND NOT isinf(cv_daily_kwh))) AS l_cv_daily_kwh, list_sort(list(active_rate_weekday) FILTER (WHERE active_rate_weekday IS NOT NULL AND NOT isnan(active_rate_weekday) AND NOT isinf(active_rate_weekday))) AS l_active_rate_weekday, list_sort(list(active_rate_weekend) FILTER (WHERE active_rate_weekend IS NOT NULL AND NOT isnan(active_rate_weekend) AND NOT isinf(active_rate_weekend))) AS l_active_rate_weekend, list_sort(list(mean_kwh_weekday) FILTER (WHERE mean_kwh_weekday IS NOT NULL AND NOT isnan(mean_kwh_weekday) AND NOT isinf(mean_kwh_weekday))) AS l_mean_kwh_weekday, list_sort(list(mean_kwh_weekend) FILTER (WHERE mean_kwh_weekend IS NOT NULL AND NOT isnan(mean_kwh_weekend) AND NOT isinf(mean_kwh_weekend))) AS l_mean_kwh_weekend, list_sort(list(winter_minus_summer) FILTER (WHERE winter_minus_summer IS NOT NULL AND NOT isnan(winter_minus_summer) AND NOT isinf(winter_minus_summer))) AS l_winter_minus_summer, list_sort(list(seasonality_amp) FILTER (WHERE seasonality_amp IS NOT NULL AND NOT isnan(seasonality_amp) AND NOT isinf(seasonality_amp))) AS l_seasonality_amp, list_sort(list(r_global) FILTER (WHERE r_global IS NOT NULL AND NOT isnan(r_global) AND NOT isinf(r_global))) AS l_r_global, list_sort(list(r_mid) FILTER (WHERE r_mid IS NOT NULL AND NOT isnan(r_mid) AND NOT isinf(r_mid))) AS l_r_mid, list_sort(list(r_summer) FILTER (WHERE r_summer IS NOT NULL AND NOT isnan(r_summer) AND NOT isinf(r_summer))) AS l_r_summer, list_sort(list(r_winter) FILTER (WHERE r_winter IS NOT NULL AND NOT isnan(r_winter) AND NOT isinf(r_winter))) AS l_r_winter
    FROM feat
),
med AS (
    SELECT CASE WHEN len(l_active_day_rate) = 0 THEN 0.0 ELSE l_active_day_rate[(len(l_active_day_rate) - 1) // 2 + 1] + (l_active_day_rate[len(l_active_day_rate) // 2 + 1] - l_active_day_rate[(len(l_active_day_rate) - 1) // 2 + 1]) * 0.5 END AS m_active_day_rate, CASE WHEN len(l_n_runs) = 0 THEN 0.0 ELSE l_n_runs[(len(l_n_runs) - 1) // 2 + 1] + (l_n_runs[len(l_n_runs) // 2 + 1] - l_n_runs[(len(l_n_runs) - 1) // 2 + 1]) * 0.5 END AS m_n_runs, CASE WHEN len(l_mean_run_len) = 0 THEN 0.0 ELSE l_mean_run_len[(len(l_mean_run_len) - 1) // 2 + 1] + (l_mean_run_len[len(l_mean_run_len) // 2 + 1] - l_mean_run_len[(len(l_mean_run_len) - 1) // 2 + 1]) * 0.5 END AS m_mean_run_len, CASE WHEN len(l_max_run_len) = 0 THEN 0.0 ELSE l_max_run_len[(len(l_max_run_len) - 1) // 2 + 1] + (l_max_run_len[len(l_max_run_len) // 2 + 1] - l_max_run_len[(len(l_max_run_len) - 1) // 2 + 1]) * 0.5 END AS m_max_run_len, CASE WHEN len(l_mean_gap_len) = 0 THEN 0.0 ELSE l_mean_gap_len[(len(l_mean_gap_len) - 1) // 2 + 1] + (l_mean_gap_len[len(l_mean_gap_len) // 2 + 1] - l_mean_gap_len[(len(l_mean_gap_len) - 1) // 2 + 1]) * 0.5 END AS m_mean_gap_len, CASE WHEN len(l_max_gap_len) = 0 THEN 0.0 ELSE l_max_gap_len[(len(l_max_gap_len) - 1) // 2 + 1] + (l_max_gap_len[len(l_max_gap_len) // 2 + 1] - l_max_gap_len[(len(l_max_gap_len) - 1) // 2 + 1]) * 0.5 END AS m_max_gap_len, CASE WHEN len(l_mean_daily_kwh) = 0 THEN 0.0 ELSE l_mean_daily_kwh[(len(l_mean_daily_kwh) - 1) // 2 + 1] + (l_mean_daily_kwh[len(l_mean_daily_kwh) // 2 + 1] - l_mean_daily_kwh[(len(l_mean_daily_kwh) - 1) // 2 + 1]) * 0.5 END AS m_mean_daily_kwh, CASE WHEN len(l_p95_daily_kwh) = 0 THEN 0.0 ELSE l_p95_daily_kwh[(len(l_p95_daily_kwh) - 1) // 2 + 1] + (l_p95_daily_kwh[len(l_p95_daily_kwh) // 2 + 1] - l_p95_daily_kwh[(len(l_p95_daily_kwh) - 1) // 2 + 1]) * 0.5 END AS m_p95_daily_kwh, CASE WHEN len(l_cv_daily_kwh) = 0 THEN 0.0 ELSE l_cv_daily_kwh[(len(l_cv_daily_kwh) - 1) // 2 + 1] + (l_cv_daily_kwh[len(l_cv_daily_kwh) // 2 + 1] - l_cv_daily_kwh[(len(l_cv_daily_kwh) - 1) // 2 + 1]) * 0.5 END AS m_cv_daily_kwh, CASE WHEN len(l_active_rate_weekday) = 0 THEN 0.0 ELSE l_active_rate_weekday[(len(l_active_rate_weekday) - 1) // 2 + 1] + (l_active_rate_weekday[len(l_active_rate_weekday) // 2 + 1] - l_active_rate_weekday[(len(l_active_rate_weekday) - 1) // 2 + 1]) * 0.5 END AS m_active_rate_weekday, CASE WHEN len(l_active_rate_weekend) = 0 THEN 0.0 ELSE l_active_rate_weekend[(len(l_active_rate_weekend) - 1) // 2 + 1] + (l_active_rate_weekend[len(l_active_rate_weekend) // 2 + 1] - l_active_rate_weekend[(len(l_active_rate_weekend) - 1) // 2 + 1]) * 0.5 END AS m_active_rate_weekend, CASE WHEN len(l_mean_kwh_weekday) = 0 THEN 0.0 ELSE l_mean_kwh_weekday[(len(l_mean_kwh_weekday) - 1) // 2 + 1] + (l_mean_kwh_weekday[len(l_mean_kwh_weekday) // 2 + 1] - l_mean_kwh_weekday[(len(l_mean_kwh_weekday) - 1) // 2 + 1]) * 0.5 END AS m_mean_kwh_weekday, CASE WHEN len(l_mean_kwh_weekend) = 0 THEN 0.0 ELSE l_mean_kwh_weekend[(len(l_mean_kwh_weekend) - 1) // 2 + 1] + (l_mean_kwh_weekend[len(l_mean_kwh_weekend) // 2 + 1] - l_mean_kwh_weekend[(len(l_mean_kwh_weekend) - 1) // 2 + 1]) * 0.5 END AS m_mean_kwh_weekend, CASE WHEN len(l_winter_minus_summer) = 0 THEN 0.0 ELSE l_winter_minus_summer[(len(l_winter_minus_summer) - 1) // 2 + 1] + (l_winter_minus_summer[len(l_winter_minus_summer) // 2 + 1] - l_winter_minus_summer[(len(l_winter_minus_summer) - 1) // 2 + 1]) * 0.5 END AS m_winter_minus_summer, CASE WHEN len(l_seasonality_amp) = 0 THEN 0.0 ELSE l_seasonality_amp[(len(l_seasonality_amp) - 1) // 2 + 1] + (l_seasonality_amp[len(l_seasonality_amp) // 2 + 1] - l_seasonality_amp[(len(l_seasonality_amp) - 1) // 2 + 1]) * 0.5 END AS m_seasonality_amp, CASE WHEN len(l_r_global) = 0 THEN 0.0 ELSE l_r_global[(len(l_r_global) - 1) // 2 + 1] + (l_r_global[len(l_r_global) // 2 + 1] - l_r_global[(len(l_r_global) - 1) // 2 + 1]) * 0.5 END AS m_r_global, CASE WHEN len(l_r_mid) = 0 THEN 0.0 ELSE l_r_mid[(len(l_r_mid) - 1) // 2 + 1] + (l_r_mid[len(l_r_mid) // 2 + 1] - l_r_mid[(len(l_r_mid) - 1) // 2 + 1]) * 0.5 END AS m_r_mid, CASE WHEN len(l_r_summer) = 0 THEN 0.0 ELSE l_r_summer[(len(l_r_summer) - 1) // 2 + 1] + (l_r_summer[len(l_r_summer) // 2 + 1] - l_r_summer[(len(l_r_summer) - 1) // 2 + 1]) * 0.5 END AS m_r_summer, CASE WHEN len(l_r_winter) = 0 THEN 0.0 ELSE l_r_winter[(len(l_r_winter) - 1) // 2 + 1] + (l_r_winter[len(l_r_winter) // 2 + 1] - l_r_winter[(len(l_r_winter) - 1) // 2 + 1]) * 0.5 END AS m_r_winter
    FROM lists
)
SELECT meter_id, COALESCE(CASE WHEN isnan(active_day_rate) OR isinf(active_day_rate) THEN NULL ELSE active_day_rate END, m_active_day_rate) AS active_day_rate, COALESCE(CASE WHEN isnan(n_runs) OR isinf(n_runs) THEN NULL ELSE n_runs END, m_n_runs) AS n_runs, COALESCE(CASE WHEN isnan(mean_run_len) OR isinf(mean_run_len) THEN NULL ELSE mean_run_len END, m_mean_run_len) AS mean_run_len, COALESCE(CASE WHEN isnan(max_run_len) OR isinf(max_run_len) THEN NULL ELSE max_run_len END, m_max_run_len) AS max_run_len, COALESCE(CASE WHEN isnan(mean_gap_len) OR isinf(mean_gap_len) THEN NULL ELSE mean_gap_len END, m_mean_gap_len) AS mean_gap_len, COALESCE(CASE WHEN isnan(max_gap_len) OR isinf(max_gap_len) THEN NULL ELSE max_gap_len END, m_max_gap_len) AS max_gap_len, COALESCE(CASE WHEN isnan(mean_daily_kwh) OR isinf(mean_daily_kwh) THEN NULL ELSE mean_daily_kwh END, m_mean_daily_kwh) AS mean_daily_kwh, COALESCE(CASE WHEN isnan(p95_daily_kwh) OR isinf(p95_daily_kwh) THEN NULL ELSE p95_daily_kwh END, m_p95_daily_kwh) AS p95_daily_kwh, COALESCE(CASE WHEN isnan(cv_daily_kwh) OR isinf(cv_daily_kwh) THEN NULL ELSE cv_daily_kwh END, m_cv_daily_kwh) AS cv_daily_kwh, COALESCE(CASE WHEN isnan(active_rate_weekday) OR isinf(active_rate_weekday) THEN NULL ELSE active_rate_weekday END, m_active_rate_weekday) AS active_rate_weekday, COALESCE(CASE WHEN isnan(active_rate_weekend) OR isinf(active_rate_weekend) THEN NULL ELSE active_rate_weekend END, m_active_rate_weekend) AS active_rate_weekend, COALESCE(CASE WHEN isnan(mean_kwh_weekday) OR isinf(mean_kwh_weekday) THEN NULL ELSE mean_kwh_weekday END, m_mean_kwh_weekday) AS mean_kwh_weekday, COALESCE(CASE WHEN isnan(mean_kwh_weekend) OR isinf(mean_kwh_weekend) THEN NULL ELSE mean_kwh_weekend END, m_mean_kwh_weekend) AS mean_kwh_weekend, COALESCE(CASE WHEN isnan(winter_minus_summer) OR isinf(winter_minus_summer) THEN NULL ELSE winter_minus_summer END, m_winter_minus_summer) AS winter_minus_summer, COALESCE(CASE WHEN isnan(seasonality_amp) OR isinf(seasonality_amp) THEN NULL ELSE seasonality_amp END, m_seasonality_amp) AS seasonality_amp, COALESCE(CASE WHEN isnan(r_global) OR isinf(r_global) THEN NULL ELSE r_global END, m_r_global) AS r_global, COALESCE(CASE WHEN isnan(r_mid) OR isinf(r_mid) THEN NULL ELSE r_mid END, m_r_mid) AS r_mid, COALESCE(CASE WHEN isnan(r_summer) OR isinf(r_summer) THEN NULL ELSE r_summer END, m_r_summer) AS r_summer, COALESCE(CASE WHEN isnan(r_winter) OR isinf(r_winter) THEN NULL ELSE r_winter END, m_r_winter) AS r_winter FROM feat, med
