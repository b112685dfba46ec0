"""Fixed schemas of the trip layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The 19 columns of a raw meter export, in file order. Trip times are zone-less
# clock times, so they are read as TIMESTAMP_NTZ and never shifted by the
# session time zone.
RAW_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Audit columns bronze adds to every raw row.
AUDIT_FIELDS = [
    StructField("ingestion_timestamp", TimestampType()),
    StructField("source_file", StringType()),
]
BRONZE_SCHEMA = StructType(RAW_SCHEMA.fields + AUDIT_FIELDS)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# The ten derived trip features silver adds, in order.
FEATURE_FIELDS = [
    StructField("trip_duration_minutes", DoubleType()),
    StructField("speed_mph", DoubleType()),
    StructField("pickup_hour", IntegerType()),
    StructField("pickup_day_of_week", IntegerType()),
    StructField("pickup_month", IntegerType()),
    StructField("time_of_day", StringType()),
    StructField("is_weekend", BooleanType()),
    StructField("fare_per_mile", DoubleType()),
    StructField("tip_percentage", DoubleType()),
    StructField("payment_type_desc", StringType()),
]
FEATURE_COLUMNS = [f.name for f in FEATURE_FIELDS]
SILVER_SCHEMA = StructType(BRONZE_SCHEMA.fields + FEATURE_FIELDS)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Zone lookup.
ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)

# Trip feed messages as delivered by the broker.
FEED_SCHEMA = StructType(
    [
        StructField("feed_partition", IntegerType()),
        StructField("feed_offset", LongType()),
        StructField("trip_key", StringType()),
        StructField("payload", StringType()),
        StructField("published_at", TimestampNTZType()),
    ]
)

# Log of the in-vehicle units. Rows with the same log_id are copies of one record.
VEHICLE_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)
