WITH kept AS (
    SELECT model, pack_id, cycle_count, capacity_kwh / rated_kwh AS health,
           ((epoch_us(tested_at) - epoch_us(installed_at)) // 7776000000000)::INT AS age_period,
           list_var_samp([v FOR v IN module_voltages IF isfinite(v)]) AS variance
    FROM battery_tests JOIN battery_packs USING (pack_id)
    LEFT JOIN current_records USING (vehicle_id)
    WHERE rated_kwh > 0 AND tested_at >= installed_at AND health BETWEEN 0.5 AND 1.1
),
medians AS (
    SELECT *, if(row_number() OVER w = 1, median(health) OVER w, NULL) AS pack_health
    FROM kept WINDOW w AS (PARTITION BY pack_id, age_period)
)
SELECT model, age_period, count(*) AS tests, count(DISTINCT pack_id) AS packs,
       quantile_cont(pack_health, 0.1) AS p10_health, quantile_cont(pack_health, 0.5) AS p50_health,
       quantile_cont(pack_health, 0.9) AS p90_health, avg(cycle_count) AS avg_cycles,
       avg(variance) AS avg_voltage_variance
FROM medians GROUP BY model, age_period
