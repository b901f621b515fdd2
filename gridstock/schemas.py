"""Column names and declared schemas of the capacity tables."""

from pyspark.sql import types as T

MONTH = "Month"
CODE = "MunicipalityNo"

# The five installed-capacity measures (MW), in declared column order.
CAPACITY_COLUMNS = [
    "CapacityGe100MW",
    "CapacityLt100MW",
    "OffshoreWindCapacity",
    "OnshoreWindCapacity",
    "SolarPowerCapacity",
]

# The five unit counts, in declared column order; the n-th count belongs to the n-th capacity.
COUNT_COLUMNS = [
    "NumberGenerationUnitsGe100MW",
    "NumberGenerationUnitsLt100MW",
    "NumberOffshoreWindGenerators",
    "NumberOnshoreWindGenerators",
    "NumberSolarPanels",
]

THERMAL_COLUMNS = CAPACITY_COLUMNS[:2]
RENEWABLE_COLUMNS = CAPACITY_COLUMNS[2:]

# The twelve fields every feed record is declared to carry.
FEED_FIELDS = [MONTH, CODE, *CAPACITY_COLUMNS, *COUNT_COLUMNS]

# Short source names pairing each capacity with its unit count.
SOURCES = ["ge100", "lt100", "offshore", "onshore", "solar"]
SOURCE_PAIRS = list(zip(SOURCES, CAPACITY_COLUMNS, COUNT_COLUMNS))

FACT_SCHEMA = T.StructType(
    [
        T.StructField(MONTH, T.StringType()),
        T.StructField(CODE, T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in CAPACITY_COLUMNS],
        *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS],
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in FEED_FIELDS],
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("last_run_timestamp", T.TimestampType()),
        T.StructField("last_processed_date", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

MAPPING_COLUMNS = [
    "municipality_code",
    "municipality_name",
    "municipality_name_danish",
    "region_code",
    "region_name",
    "region_name_danish",
]
MAPPING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MAPPING_COLUMNS])

ENRICHED_COLUMNS = [
    MONTH,
    CODE,
    "municipality_name",
    "municipality_name_danish",
    "region_name",
    "region_name_danish",
    *CAPACITY_COLUMNS,
    *COUNT_COLUMNS,
    "total_thermal_capacity_mw",
    "total_renewable_capacity_mw",
    "renewable_percentage",
]

CAPACITY_PIPELINE = "capacity_pipeline"
