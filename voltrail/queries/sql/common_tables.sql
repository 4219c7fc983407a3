-- Tables that the statements share. Days are UTC days whatever the session's time zone, and
-- "x + sign(x) * 1e-9" makes a half that floating point has just missed round away from zero.
WITH
uploads_and_readings AS (
    SELECT NULL::BIGINT AS upload_id, NULL::TIMESTAMPTZ AS received_at, * FROM telemetry
    UNION ALL BY NAME
    SELECT * FROM telemetry_late
),
finite_rows AS (
    SELECT upload_id, received_at, vehicle_id, timestamp,
           if(isfinite(COLUMNS('itude$|^battery|^motor|speed|odometer')),
              COLUMNS('itude$|^battery|^motor|speed|odometer'), NULL),
           charging_status,
           if(isfinite(power_consumption), power_consumption, NULL) AS power_consumption,
           make_timestamp(epoch_us(timestamp))::DATE AS event_date
    FROM uploads_and_readings
),
readings AS (SELECT * FROM finite_rows WHERE upload_id IS NULL),
fact AS (SELECT * FROM readings WHERE timestamp IS NOT NULL),
named AS (SELECT * FROM fact WHERE vehicle_id IS NOT NULL),
greatest_rows AS (
    SELECT * FROM finite_rows
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY upload_id IS NULL, vehicle_id, timestamp
        ORDER BY received_at DESC, upload_id DESC, latitude DESC, longitude DESC, battery_soc DESC,
                 battery_voltage DESC, battery_temperature DESC, motor_temperature DESC, speed DESC,
                 odometer DESC, charging_status DESC, power_consumption DESC
    )
),
instants AS (SELECT * FROM greatest_rows WHERE upload_id IS NULL),
corrections AS (SELECT * FROM greatest_rows WHERE upload_id IS NOT NULL),
corrected AS (
    SELECT * FROM fact ANTI JOIN corrections USING (vehicle_id, timestamp)
    UNION ALL BY NAME
    SELECT * FROM corrections
),
starts AS (
    SELECT vehicle_id, timestamp, battery_soc FROM fact
    QUALIFY charging_status AND lag(charging_status) OVER (
        PARTITION BY vehicle_id
        ORDER BY timestamp, charging_status NULLS FIRST, battery_soc NULLS FIRST
    ) IS NOT TRUE
),
vehicles AS (
    SELECT vehicle_id,
           ['Model A', 'Model B', 'Model C', 'Model D'][n % 4 + 1] AS model,
           2019 + n % 6 AS manufacture_year,
           [40, 60, 75, 90][n % 4 + 1]::DOUBLE AS battery_capacity_kwh,
           ['north', 'south', 'east', 'west'][n % 4 + 1] AS fleet,
           ['Maharashtra', 'Karnataka', 'Tamil Nadu', 'Gujarat'][n % 4 + 1] AS region
    FROM (
        SELECT DISTINCT vehicle_id, try_cast(regexp_extract(vehicle_id, '[0-9]+$') AS BIGINT) AS n
        FROM fact
    )
),
current_records AS (
    SELECT * FROM vehicle_registry
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY updated_at DESC, record_id DESC) = 1
),
effective_records AS (
    SELECT * REPLACE (retired IS TRUE AS retired) FROM vehicle_registry
    QUALIFY record_id = max(record_id) OVER (PARTITION BY vehicle_id, updated_at)
),
texts AS (
    SELECT DISTINCT message_id, publish_time, try(decode(payload)) AS text,
           CASE WHEN text IS NULL THEN 'not_utf8'
                WHEN NOT json_valid(text) THEN 'not_json'
                WHEN json_type(text) <> 'OBJECT' THEN 'not_object' END AS syntax_fault
    FROM telemetry_messages
),
fields AS (
    SELECT message_id, publish_time, f.key AS field, f.value ->> '$' AS value,
           if(f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number',
              if(f.type = 'VARCHAR', 'string', lower(f.type))) AS json_type,
           CASE WHEN field IN ('vehicle_id', 'timestamp') THEN 'string'
                WHEN field = 'charging_status' THEN 'boolean'
                WHEN field IN ('latitude', 'longitude', 'battery_soc', 'battery_voltage',
                               'battery_temperature', 'motor_temperature', 'speed', 'odometer',
                               'power_consumption') THEN 'number' END AS declared_type
    FROM texts, json_each(if(syntax_fault IS NULL, text, '{}')) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY message_id, f.key)
),
typed_fields AS (
    SELECT *,
           if(json_type = 'number' AND isfinite(try_cast(value AS DOUBLE)),
              try_cast(value AS DOUBLE), NULL) AS number,
           CASE WHEN json_type = 'string' AND regexp_full_match(value,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(value || if(regexp_matches(value, 'T.*[Z+-]'), '', 'Z')
                              AS TIMESTAMPTZ)
           END AS instant
    FROM fields
),
decoded AS (
    SELECT message_id,
           any_value(value) FILTER (field = 'vehicle_id' AND (
               json_type = 'string' OR regexp_full_match(value, '-?[1-9]\d*'))) AS vehicle_id,
           any_value(instant) FILTER (field = 'timestamp') AS timestamp,
           any_value(number) FILTER (field = 'latitude') AS latitude,
           any_value(number) FILTER (field = 'longitude') AS longitude,
           any_value(number) FILTER (field = 'battery_soc') AS battery_soc,
           any_value(number) FILTER (field = 'battery_voltage') AS battery_voltage,
           any_value(number) FILTER (field = 'battery_temperature') AS battery_temperature,
           any_value(number) FILTER (field = 'motor_temperature') AS motor_temperature,
           any_value(number) FILTER (field = 'speed') AS speed,
           any_value(number) FILTER (field = 'odometer') AS odometer,
           any_value(value = 'true') FILTER (field = 'charging_status' AND json_type = 'boolean')
               AS charging_status,
           any_value(number) FILTER (field = 'power_consumption') AS power_consumption,
           bool_or(json_type <> 'null' AND (
               json_type <> declared_type OR (field = 'timestamp' AND instant IS NULL))) AS mistyped
    FROM typed_fields GROUP BY message_id
),
messages AS (
    SELECT * EXCLUDE (text), make_timestamp(epoch_us(timestamp))::DATE AS event_date,
           coalesce(syntax_fault, CASE WHEN coalesce(vehicle_id, '') = '' THEN 'bad_vehicle_id'
                                       WHEN timestamp IS NULL THEN 'bad_timestamp' END) AS fault
    FROM texts LEFT JOIN decoded USING (message_id)
),
live AS (
    SELECT *, nullif(concat_ws(',',
               if(battery_temperature > 38, 'battery_temp_high', NULL),
               if(motor_temperature > 70, 'motor_temp_high', NULL),
               if(battery_soc < 15 AND speed > 0 AND charging_status IS NOT TRUE,
                  'low_soc_while_driving', NULL)), '') AS anomaly_reason
    FROM messages WHERE fault IS NULL
),
deliveries AS (SELECT message_id FROM telemetry_messages),
landed AS (
    SELECT * FROM deliveries JOIN messages USING (message_id)
    WHERE syntax_fault IS NULL AND mistyped IS NOT TRUE
),
nightly_flags AS (
    SELECT vehicle_id, timestamp, battery_soc, battery_temperature, motor_temperature, speed,
           power_consumption, charging_status, battery OR motor OR low AS is_anomaly,
           concat_ws(',', if(battery, 'battery_temp_high', NULL),
                     if(motor, 'motor_temp_high', NULL),
                     if(low, 'low_soc_while_driving', NULL)) AS anomaly_reason, event_date
    FROM (
        SELECT *, battery_temperature > 38 AS battery, motor_temperature > 70 AS motor,
               battery_soc < 15 AND speed > 0 AND NOT charging_status AS low
        FROM fact
    )
),
health AS (
    SELECT *, round(greatest(0, 100 - 2 * (avg_batt_temp_c - 25)) + 1e-9, 1) AS health_score
    FROM (
        SELECT source, vehicle_id,
               round(COLUMNS('_(pct|c|voltage|kmh)$')
                     + sign(COLUMNS('_(pct|c|voltage|kmh)$')) * 1e-9, 2),
               round(power + sign(power) * 1e-9, 3) AS avg_power_kw,
               round(COLUMNS('_(kwh|hours)$') + 1e-9, 2), total_readings
        FROM (
            SELECT source, vehicle_id, avg(battery_soc) AS avg_soc_pct,
                   avg(battery_temperature) AS avg_batt_temp_c,
                   max(battery_temperature) AS max_batt_temp_c, avg(battery_voltage) AS avg_voltage,
                   avg(motor_temperature) AS avg_motor_temp_c, avg(speed) AS avg_speed_kmh,
                   avg(power_consumption) AS power,
                   sum(greatest(power_consumption, 0)) / 12 AS total_energy_kwh,
                   sum(greatest(-power_consumption, 0)) / 12 AS total_charged_kwh,
                   count(*) FILTER (charging_status) / 12 AS charging_hours,
                   count(*) AS total_readings
            FROM (
                SELECT 'lake' AS source, * FROM fact
                UNION ALL SELECT 'before run day', * FROM fact WHERE event_date < DATE '2025-06-04'
                UNION ALL SELECT 'with uploads', * FROM finite_rows WHERE timestamp IS NOT NULL
            )
            GROUP BY ALL
        )
    )
),
daily AS (
    SELECT source, vehicle_id, event_date,
           round(COLUMNS('_(soc|batt_temp|voltage)$')
                 + sign(COLUMNS('_(soc|batt_temp|voltage)$')) * 1e-9, 2),
           round(deviation + 1e-9, 4) AS voltage_stddev,
           round(COLUMNS('_(motor_temp|speed)$') + sign(COLUMNS('_(motor_temp|speed)$')) * 1e-9, 2),
           round(power + sign(power) * 1e-9, 3) AS avg_power,
           round(energy + 1e-9, 2) AS daily_energy_kwh, charging_intervals
    FROM (
        SELECT source, vehicle_id, event_date, avg(battery_soc) AS avg_soc,
               min(battery_soc) AS min_soc, avg(battery_temperature) AS avg_batt_temp,
               max(battery_temperature) AS max_batt_temp, avg(battery_voltage) AS avg_voltage,
               stddev_samp(battery_voltage) AS deviation, avg(motor_temperature) AS avg_motor_temp,
               avg(speed) AS avg_speed, avg(power_consumption) AS power,
               sum(if(power_consumption < 0, 0, power_consumption)) / 12 AS energy,
               count(*) FILTER (charging_status) AS charging_intervals
        FROM (
            SELECT 'lake' AS source, * FROM fact
            UNION ALL BY NAME SELECT 'corrected' AS source, * FROM corrected
            UNION ALL BY NAME SELECT 'topic' AS source, * FROM live
        )
        GROUP BY ALL
    )
),
labelled AS (
    SELECT d.* EXCLUDE (source), h.health_score, h.total_energy_kwh AS lifetime_energy_kwh,
           h.charging_hours AS lifetime_charging_hours,
           quantile_disc(max_batt_temp, 0.95) OVER () AS threshold,
           max_batt_temp > threshold AS is_anomaly
    FROM daily d LEFT JOIN health h ON h.source = 'before run day' AND h.vehicle_id = d.vehicle_id
    WHERE d.source = 'lake'
)
