"""Explicit schemas for all inputs and stored tables. Reads never use schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
NUMBER = DoubleType()
LONG = LongType()
INT = IntegerType()
INSTANT, DAY = TimestampType(), DateType()


def _struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``, all nullable."""
    inherited = [field for part in parts for field in part]
    return StructType(inherited + [StructField(*column) for column in columns.items()])


def _select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


# Inputs

READING = _struct(
    vehicle_id=TEXT,
    timestamp=INSTANT,
    latitude=NUMBER,  # degrees
    longitude=NUMBER,  # degrees
    battery_soc=NUMBER,  # percent
    battery_voltage=NUMBER,  # volts
    battery_temperature=NUMBER,  # degrees Celsius
    motor_temperature=NUMBER,  # degrees Celsius
    speed=NUMBER,  # km/h
    odometer=NUMBER,  # km
    charging_status=FLAG,  # true while plugged in
    power_consumption=NUMBER,  # kW, negative while energy flows into the pack
)
READING_KEY = ["vehicle_id", "timestamp"]
VEHICLE_DAY = ["vehicle_id", "event_date"]
HOUR = "hour"
VEHICLE_HOUR = [*VEHICLE_DAY, HOUR]
READING_VALUES = [name for name in READING.names if name not in READING_KEY]
MEASURES = [field.name for field in READING if field.dataType == NUMBER]

UPLOAD = _struct(upload_id=LONG, received_at=INSTANT)
LATE_READING = _struct(UPLOAD, READING)

MESSAGE = _struct(message_id=LONG, publish_time=INSTANT, payload=BYTES)

VEHICLE = _struct(
    vehicle_id=TEXT,
    model=TEXT,
    manufacture_year=LONG,
    battery_capacity_kwh=NUMBER,
    fleet=TEXT,
    region=TEXT,
)
VEHICLE_ATTRIBUTES = VEHICLE.names[1:]
REGISTRY_RECORD = _struct(VEHICLE, retired=FLAG, updated_at=INSTANT, record_id=LONG)

STATION = _struct(station_id=LONG, station_name=TEXT, latitude=NUMBER, longitude=NUMBER)

PACK = _struct(
    pack_id=LONG,
    vehicle_id=TEXT,
    rated_kwh=NUMBER,
    installed_at=INSTANT,
    removed_at=INSTANT,  # null while in service
    removal_reason=TEXT,  # worn, fault or damage
)
PACK_TEST = _struct(
    test_id=LONG,
    pack_id=LONG,
    tested_at=INSTANT,
    capacity_kwh=NUMBER,
    cycle_count=LONG,
    battery_temperature=NUMBER,
    module_voltages=ArrayType(NUMBER),
)

# Stored readings

LAKE = _struct(READING, date=DAY)
RAW = _struct(READING, event_date=DAY)
FACT = _select_fields(
    RAW,
    "vehicle_id",
    "timestamp",
    "event_date",
    "battery_soc",
    "battery_voltage",
    "battery_temperature",
    "motor_temperature",
    "speed",
    "odometer",
    "power_consumption",
    "charging_status",
    "latitude",
    "longitude",
)
CORRECTED_FACT = _struct(FACT, UPLOAD)
REJECTED_READING = _struct(READING, reasons=TEXT)

ENRICHED_INPUT = _select_fields(
    READING,
    "vehicle_id",
    "timestamp",
    "battery_soc",
    "battery_temperature",
    "motor_temperature",
    "speed",
    "power_consumption",
    "charging_status",
)
ENRICHED = _struct(
    ENRICHED_INPUT,
    is_anomaly=FLAG,
    anomaly_reason=TEXT,
    processed_at=INSTANT,
    event_date=DAY,
)

REGISTRY_PERIOD = _struct(
    VEHICLE, retired=FLAG, valid_from=INSTANT, valid_to=INSTANT, version=INT
)

# Health, features and scores

AVERAGED_MEASURES = [
    "battery_soc",
    "battery_temperature",
    "battery_voltage",
    "motor_temperature",
    "speed",
    "power_consumption",
]
TOTALS = _struct(
    readings=LONG,
    charging_readings=LONG,
    drawn_kw=NUMBER,
    charged_kw=NUMBER,
    **{f"{measure}_sum": NUMBER for measure in AVERAGED_MEASURES},
    **{f"{measure}_count": LONG for measure in AVERAGED_MEASURES},
    lowest_soc=NUMBER,
    highest_batt_temp=NUMBER,
)
DAILY_TOTALS = _struct(TOTALS, voltage_squares=NUMBER)
HEALTH_TOTALS = _struct(_select_fields(RAW, "vehicle_id"), TOTALS)
HEALTH_UPLOAD = _struct(UPLOAD, batch=TEXT, received_date=DAY)
HEALTH = _struct(
    vehicle_id=TEXT,
    avg_soc_pct=NUMBER,
    avg_batt_temp_c=NUMBER,
    max_batt_temp_c=NUMBER,
    avg_voltage=NUMBER,
    avg_motor_temp_c=NUMBER,
    avg_speed_kmh=NUMBER,
    avg_power_kw=NUMBER,
    total_energy_kwh=NUMBER,
    total_charged_kwh=NUMBER,
    charging_hours=NUMBER,
    total_readings=LONG,
    health_score=NUMBER,
)

DAILY_MEASURES = _struct(
    avg_soc=NUMBER,
    min_soc=NUMBER,
    avg_batt_temp=NUMBER,
    max_batt_temp=NUMBER,
    avg_voltage=NUMBER,
    voltage_stddev=NUMBER,
    avg_motor_temp=NUMBER,
    avg_speed=NUMBER,
    avg_power=NUMBER,
    daily_energy_kwh=NUMBER,
    charging_intervals=LONG,
)
LIFETIME_MEASURES = _struct(
    health_score=NUMBER, lifetime_energy_kwh=NUMBER, lifetime_charging_hours=NUMBER
)
DAILY = _struct(_select_fields(RAW, *VEHICLE_DAY), DAILY_MEASURES)
CORRECTED_DAILY = _struct(DAILY, recomputed=FLAG)
FEATURES = _struct(DAILY, LIFETIME_MEASURES, is_anomaly=FLAG)

MODEL_TERM = _struct(term=TEXT, weight=NUMBER, fill_value=NUMBER)
PREDICTION = _struct(
    vehicle_id=TEXT,
    event_date=DAY,
    predicted_is_anomaly=FLAG,
    anomaly_probability=NUMBER,
    max_batt_temp=NUMBER,
    avg_batt_temp=NUMBER,
    health_score=NUMBER,
    refreshed_at=INSTANT,
)

MODEL_HISTORY = _struct(history_rows=LONG, threshold=NUMBER)
BACKTEST_SCORE = _struct(
    vehicle_id=TEXT,
    event_date=DAY,
    history_rows=LONG,
    max_batt_temp=NUMBER,
    threshold=NUMBER,
    is_anomaly=FLAG,
    anomaly_probability=NUMBER,
)

DAY_OUTCOME = _struct(
    _select_fields(RAW, *VEHICLE_DAY), flagged=LONG, anomaly_probability=NUMBER
)
RESTATED_DAY = _struct(
    vehicle_id=TEXT,
    event_date=DAY,
    touched=FLAG,
    readings=LONG,
    flagged_before=LONG,
    flagged_after=LONG,
    max_batt_temp=NUMBER,
    probability_before=NUMBER,
    probability_after=NUMBER,
    alert_change=TEXT,
)

TEMPERATURE_SKETCH = _struct(event_date=DAY, readings=LONG, sketch=BYTES)
ACTIVITY_SKETCH = _struct(
    cell_lat=INT, cell_lon=INT, event_date=DAY, readings=LONG, sketch=BYTES
)

# Tables populated from the topic

REJECTED_MESSAGE = _struct(MESSAGE, reason=TEXT, deliveries=LONG, publish_date=DAY)
UNLANDED_MESSAGE = _struct(MESSAGE, reason=TEXT, publish_date=DAY)
SEEN_MESSAGE = _struct(message_id=LONG, publish_date=DAY)
BACKLOG = _struct(
    deliveries=LONG,
    enriched_rows=LONG,
    dropped_rows=LONG,
    oldest_published=INSTANT,
    newest_published=INSTANT,
)
DRAIN = _struct(_struct(drain=INT), BACKLOG, backlog_high=FLAG, beyond_retention=FLAG)

LANDED = _struct(READING, ingest_time=INSTANT, event_date=DAY)
UNIQUE_READING = _struct(
    READING, message_id=LONG, publish_time=INSTANT, event_date=DAY, hour=INT
)
VEHICLE_STATE = _struct(
    vehicle_id=TEXT,
    timestamp=INSTANT,
    message_id=LONG,
    latitude=NUMBER,
    longitude=NUMBER,
    battery_soc=NUMBER,
    battery_temperature=NUMBER,
    state=TEXT,
)
ALERT = _struct(
    message_id=LONG,
    vehicle_id=TEXT,
    timestamp=INSTANT,
    anomaly_reason=TEXT,
    fleet=TEXT,
    region=TEXT,
    registered=FLAG,
    event_date=DAY,
)
ANOMALY_WINDOW = _struct(
    vehicle_id=TEXT,
    window_start=INSTANT,
    messages=LONG,
    anomalies=LONG,
    max_batt_temp=NUMBER,
    event_date=DAY,
)
ONLINE_PERIOD = _struct(
    vehicle_id=TEXT,
    start_time=INSTANT,
    end_time=INSTANT,
    messages=LONG,
    min_soc=NUMBER,
    event_date=DAY,
)
DELIVERY_HEALTH = _struct(
    hour_start=INSTANT,
    deliveries=LONG,
    messages=LONG,
    invalid=LONG,
    late=LONG,
    early=LONG,
    max_lag_seconds=NUMBER,
    publish_date=DAY,
)
LIVE_DAILY = _struct(DAILY, DAILY_TOTALS)
RISK_SCORE = _struct(
    vehicle_id=TEXT,
    event_date=DAY,
    messages=LONG,
    max_batt_temp=NUMBER,
    anomaly_probability=NUMBER,
    high_risk=FLAG,
)
LIVE_SCORE = _struct(RISK_SCORE, DAILY_TOTALS)

_CHARGE = _select_fields(RAW, "vehicle_id", "timestamp", "battery_soc", "event_date")
CHARGE_START = _struct(_CHARGE, hour=INT)
PLUG_READING = _struct(CHARGE_START, charging_status=FLAG, message_id=LONG)
CALENDAR = _struct(vehicle_id=TEXT, days=ArrayType(DAY))
CHARGE_EVENT = _struct(_CHARGE, charging_status=FLAG)
LOGGED_CHARGE_EVENT = _struct(CHARGE_EVENT, hour=INT)
LOW_CHARGE_FOLLOWUP = _struct(
    vehicle_id=TEXT,
    warned_at=INSTANT,
    battery_soc=NUMBER,
    charging_at=INSTANT,
    event_date=DAY,
    hour=INT,
)
