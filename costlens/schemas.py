"""Declared schemas of every input.

Readers pass these to ``spark.read.schema(...)`` so a dump is never
inferred: per-kind inventory properties are nullable, and a file that
lacks a column reads it as null instead of failing half way.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID_DESC = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("description", T.StringType())]
)
_ID_NAME = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)

LABEL = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

LINE_ITEMS = T.StructType(
    [
        T.StructField("billing_account_id", T.StringType()),
        T.StructField("service", _ID_DESC),
        T.StructField("sku", _ID_DESC),
        T.StructField("usage_start_time", T.TimestampType()),
        T.StructField("usage_end_time", T.TimestampType()),
        T.StructField("project", _ID_NAME),
        T.StructField("labels", T.ArrayType(LABEL)),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("location", T.StringType()),
                    T.StructField("region", T.StringType()),
                ]
            ),
        ),
        T.StructField("resource", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("export_time", T.TimestampType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField(
            "usage",
            T.StructType(
                [
                    T.StructField("amount", T.DoubleType()),
                    T.StructField("unit", T.StringType()),
                ]
            ),
        ),
        T.StructField("invoice", T.StructType([T.StructField("month", T.StringType())])),
        T.StructField("seller_name", T.StringType()),
        T.StructField("partition_date", T.DateType()),
    ]
)

ENV_REGISTRY = T.StructType(
    [
        T.StructField("env", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

SKU_CATEGORIES = T.StructType(
    [T.StructField("sku", T.StringType()), T.StructField("category", T.StringType())]
)

REPORTED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ctime", T.TimestampType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("instances", T.ArrayType(T.StringType())),
        T.StructField("users", T.ArrayType(T.StringType())),
        T.StructField("size_gb", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("instance_cores", T.DoubleType()),
        T.StructField("instance_memory", T.DoubleType()),
    ]
)

RESOURCES = T.StructType(
    [
        T.StructField("node_id", T.StringType()),
        T.StructField("kinds", T.ArrayType(T.StringType())),
        T.StructField("reported", REPORTED),
        T.StructField(
            "ancestors",
            T.StructType(
                [
                    T.StructField(
                        "account",
                        T.StructType(
                            [
                                T.StructField(
                                    "reported",
                                    T.StructType([T.StructField("name", T.StringType())]),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)

RESOURCE_EDGES = T.StructType(
    [T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())]
)

MONEY = T.DecimalType(24, 12)
