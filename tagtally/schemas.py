"""Fixed schemas of inputs, intermediate rows and results.

Inputs are always read with these schemas, never inferred, so a streaming
source and a batch source of the same table produce identical plans.
"""

from pyspark.sql import types as T

# Landed post messages: one JSON text per row.
POST_ENVELOPE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Command records as a topic delivers them.
COMMAND_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The envelope every command source is reduced to.
COMMAND_ENVELOPE = POST_ENVELOPE

# Cells of the keyed statistics store.
STAT_TABLE = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
    ]
)

# The part of a post object that affects results.  ``delete`` and ``limit``
# are only read to classify notices; ``_corrupt`` receives unparseable text.
POST_JSON = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    ),
                    T.StructField(
                        "user_mentions",
                        T.ArrayType(
                            T.StructType([T.StructField("screen_name", T.StringType())])
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("delete", T.StringType()),
        T.StructField("limit", T.StringType()),
        T.StructField("_end", T.LongType()),
    ]
)

# A message in a list with its end mark, as ``parse_post_json`` writes it.
POST_IN_LIST = T.StructType([T.StructField("m", T.ArrayType(POST_JSON)), T.StructField("_corrupt", T.StringType())])
