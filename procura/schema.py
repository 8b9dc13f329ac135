"""Declared schemas of the register tables.

Schemas are declared rather than inferred so that an empty stage, a year file
with a drifting column set, or a landing with odd records all read back with
the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECORD_FIELDS = (
    ("ContractId", T.LongType()),
    ("ContractNumber", T.StringType()),
    ("Contractors", T.StringType()),
    ("DateOfGrant", T.StringType()),
    ("EffectiveDateFrom", T.StringType()),
    ("EffectiveDateTo", T.StringType()),
    ("AmountToPay", T.DoubleType()),
    ("Service", T.StringType()),
    ("ServiceGroup", T.StringType()),
    ("EntityId", T.LongType()),
    ("EntityName", T.StringType()),
    ("CancellationDate", T.StringType()),
)

RECORD_COLUMNS = tuple(name for name, _ in RECORD_FIELDS)
DATE_COLUMNS = ("DateOfGrant", "EffectiveDateFrom", "EffectiveDateTo", "CancellationDate")
KEY_COLUMNS = (
    "normalized_EntityName",
    "normalized_Contractors",
    "normalized_Service",
    "normalized_ServiceGroup",
)

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])
CONTRACT_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("year", T.IntegerType(), True)])
KEYED_SCHEMA = T.StructType(
    CONTRACT_SCHEMA.fields + [T.StructField(k, T.StringType(), True) for k in KEY_COLUMNS]
)

CONTRACT_COLUMNS = tuple(f.name for f in CONTRACT_SCHEMA.fields)
KEYED_COLUMNS = tuple(f.name for f in KEYED_SCHEMA.fields)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("download_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("date_from", T.StringType()),
        T.StructField("date_to", T.StringType()),
        T.StructField("draw", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

RELOAD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("window_from", T.StringType()),
        T.StructField("window_to", T.StringType()),
    ]
    + list(RECORD_SCHEMA.fields)
)
