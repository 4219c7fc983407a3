WITH packs AS (
    SELECT model, TIMESTAMPTZ '2025-06-05 00:00:00Z' AS checked,
           ((epoch_us(least(removed_at, checked)) - epoch_us(installed_at)) // 86400000000)::INT
               AS age_days,
           (removed_at < checked AND removal_reason IN ('worn', 'fault')) IS TRUE AS failed
    FROM battery_packs LEFT JOIN current_records USING (vehicle_id)
    WHERE installed_at < checked AND (removed_at < installed_at) IS NOT TRUE
),
ages AS (
    SELECT model, age_days,
           (sum(count(*)) OVER (PARTITION BY model ORDER BY age_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS censored
    FROM packs GROUP BY model, age_days
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY age_days) AS survival
FROM ages
