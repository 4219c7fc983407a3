SELECT * EXCLUDE (threshold) REPLACE (
    coalesce(health_score, 100) AS health_score,
    coalesce(lifetime_energy_kwh, daily_energy_kwh) AS lifetime_energy_kwh,
    coalesce(lifetime_charging_hours, charging_intervals / 12) AS lifetime_charging_hours
)
FROM labelled
