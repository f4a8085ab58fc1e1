"""Fixed schemas of the raw inputs and of the stored tables."""

from pyspark.sql import types as T

# One row per column of a table on a database server.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType(), True),
        T.StructField("port", T.IntegerType(), True),
        T.StructField("db_name", T.StringType(), True),
        T.StructField("tab_name", T.StringType(), True),
        T.StructField("col_name", T.StringType(), True),
    ]
)

# One row per SQL statement sent from a client (orig_*) to a server (resp_*).
QUERY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("orig_h", T.StringType(), True),
        T.StructField("orig_p", T.IntegerType(), True),
        T.StructField("resp_h", T.StringType(), True),
        T.StructField("resp_p", T.IntegerType(), True),
        T.StructField("cmd", T.StringType(), True),
    ]
)

# Stored table static_data: one row per node with its column names.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.StringType(), True),
        T.StructField("col_name_list", T.ArrayType(T.StringType(), True), True),
    ]
)

# Stored table dynamic_data: one row per access event.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("node_id", T.StringType(), True),
        T.StructField("orig_h", T.StringType(), True),
        T.StructField("orig_p", T.IntegerType(), True),
        T.StructField("col_name_list", T.ArrayType(T.StringType(), True), True),
    ]
)

LOG_COLUMNS = [f.name for f in QUERY_LOG_SCHEMA.fields]
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
EVENT_COLUMNS = [f.name for f in EVENTS_SCHEMA.fields]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# Delimiter between the four parts of a node key.
NODE_KEY_DELIMITER = ":::"

# Format of the query log's time text.
LOG_TIME_FORMAT = "yyyy-MM-dd/HH:mm:ss.SSS"
