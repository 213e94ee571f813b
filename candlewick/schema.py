"""Column names and declared schemas shared by every operator."""

from pyspark.sql import types as T

PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_FIELDS = PRICE_FIELDS + ["volume"]
BAR_COLUMNS = ["symbol", "ts"] + BAR_FIELDS

BAR_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(f, T.DoubleType()) for f in BAR_FIELDS]
)

# Layout of a headed per-symbol bar file as written by the store and by
# vendor downloads: timestamp text first, then the five numeric fields.
BAR_FILE_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in BAR_FIELDS]
)

BAR_FILE_EPOCH_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in BAR_FIELDS]
)
