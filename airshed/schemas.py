"""Column groups, declared schemas and the AQI category bands."""

from __future__ import annotations

from pyspark.sql import types as T

# Concentrations in µg/m³, in mart column order.
POLLUTANTS = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
)
# Extra daily measures that only the history export carries.
EXTRAS = ("aerosol_optical_depth", "dust", "uv_index")
# Air-quality indices as delivered by the source (never computed here).
INDICES = ("us_aqi", "european_aqi")
MEASURES = POLLUTANTS + EXTRAS + INDICES

# US AQI health categories: (inclusive upper bound, label), checked in order;
# anything above the last bound (and NaN) is Hazardous, NULL is Unknown.
AQI_BANDS = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
)
AQI_TOP_CATEGORY = "Hazardous"
AQI_UNKNOWN = "Unknown"
# The categories a valid mart row may carry; Unknown is deliberately absent.
ACCEPTED_CATEGORIES = tuple(label for _, label in AQI_BANDS) + (AQI_TOP_CATEGORY,)

# Bronze hourly record: one flattened poll of one sensor.
BRONZE_HOURLY = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("observed_at", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in POLLUTANTS]
    + [T.StructField(c, T.LongType()) for c in INDICES]
)

# The same records as JSON text, where an index of 60 may stand as 60.0, which a whole-number field would read as NULL.
BRONZE_JSON = T.StructType([T.StructField(f.name, T.DoubleType()) if f.name in INDICES else f for f in BRONZE_HOURLY])

# Silver hourly reading, in written column order (date is the partition column).
SILVER_HOURLY_COLUMNS = (
    ("station_id", "sensor_id", "timestamp")
    + POLLUTANTS
    + INDICES
    + ("date", "hour", "ingested_at")
)

# The fields of a poll response body that the landing step uses. They are read as
# text, so a value of another type never makes the whole body unreadable.
PAYLOAD_CURRENT = T.StructType([T.StructField(c, T.StringType()) for c in ("time", *POLLUTANTS, *INDICES)])
PAYLOAD = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("current", PAYLOAD_CURRENT),
    ]
)

# Daily history export: every column arrives as text.
HISTORY_TEXT = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in MEASURES]
)

# Silver hourly as read back from its day-partitioned folder (date last).
SILVER_HOURLY = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in POLLUTANTS + INDICES]
    + [
        T.StructField("hour", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
    ]
)

# A landed bronze record from a poll response; run_date and run_hour name its slot.
BRONZE_RECORD = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("observed_at", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in POLLUTANTS + INDICES]
    + [T.StructField("run_date", T.StringType()), T.StructField("run_hour", T.StringType())]
)
