"""Catalog entries of the feature table and its training view.

The table is an external Parquet table in the session catalog, located in the
shared workspace, with a comment per column and its key, event time and version
as table properties. It is created only when absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.schemas import (
    DEFAULT_LABELS,
    FEATURE_COLUMNS,
    FEATURE_FIELDS,
    FEATURE_TABLE_NAME,
    FEATURE_TABLE_VERSION,
    KEY_COLUMNS,
    PARTITION_COLUMN,
    TARGET_COLUMNS,
    TRAINING_VIEW_NAME,
    TRAINING_VIEW_VERSION,
)


def descriptions(feature_docs: DataFrame) -> DataFrame:
    """(column_name, description): the trimmed description of each feature column, "" when missing.

    Doc rows for names the table lacks are dropped; the result is the 68 columns.
    """
    spark = feature_docs.sparkSession
    columns = spark.createDataFrame(
        [(n, i + 1, t.simpleString()) for i, (n, t) in enumerate(FEATURE_FIELDS)],
        "column_name string, position bigint, data_type string",
    )
    docs = feature_docs.select(F.col("feature_name").alias("column_name"), F.trim("description").alias("_d"))
    joined = columns.join(docs, "column_name", "left")
    return joined.select(
        "column_name",
        "position",
        "data_type",
        F.coalesce(F.col("_d"), F.lit("")).alias("description"),
        F.col("column_name").isin(KEY_COLUMNS).alias("is_key"),
        (F.col("column_name") == F.lit("timestamp")).alias("is_event_time"),
    )


def table_name(version: int = FEATURE_TABLE_VERSION) -> str:
    return f"{FEATURE_TABLE_NAME}_v{version}"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table_if_absent(spark: SparkSession, catalog_rows: DataFrame, location: str) -> bool:
    """Create the versioned feature table at ``location``; returns False when it already existed.

    ``catalog_rows`` are the 68 (column_name, data_type, description) rows; their
    descriptions become column comments.
    """
    name = table_name()
    if spark.catalog.tableExists(name):
        return False
    comments = {r["column_name"]: r["description"] for r in catalog_rows.select("column_name", "description").collect()}
    cols = ", ".join(f"`{n}` {t.simpleString()} COMMENT {_quote(comments.get(n, ''))}" for n, t in FEATURE_FIELDS)
    props = {
        "version": str(FEATURE_TABLE_VERSION),
        "primary_key": ",".join(KEY_COLUMNS),
        "event_time": "timestamp",
    }
    prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{PARTITION_COLUMN}` date) USING parquet "
        f"PARTITIONED BY (`{PARTITION_COLUMN}`) LOCATION {_quote(location)} TBLPROPERTIES ({prop_sql})"
    )
    register_partitions(spark)
    return True


def register_partitions(spark: SparkSession) -> None:
    """Let the named table see all date partitions that its folder holds."""
    spark.catalog.recoverPartitions(table_name())


def stored_descriptions(spark: SparkSession) -> DataFrame:
    """The same columns as ``descriptions``, from the existing table's own catalogue entry."""
    types = {n: t.simpleString() for n, t in FEATURE_FIELDS}
    columns = [c for c in spark.catalog.listColumns(table_name()) if c.name in types]
    rows = [
        (c.name, i + 1, types[c.name], c.description or "", c.name in KEY_COLUMNS, c.name == "timestamp")
        for i, c in enumerate(columns)
    ]
    schema = "column_name string, position bigint, data_type string, description string, is_key boolean, is_event_time boolean"
    return spark.createDataFrame(rows, schema)


def column_roles(drop_other_targets: bool = False) -> list[tuple[str, str]]:
    roles = []
    for name in FEATURE_COLUMNS:
        if name in KEY_COLUMNS:
            roles.append((name, "key"))
        elif name in DEFAULT_LABELS:
            roles.append((name, "label"))
        elif name in TARGET_COLUMNS and drop_other_targets:
            continue
        else:
            roles.append((name, "feature"))
    return roles


def create_training_view(features: DataFrame, drop_other_targets: bool = False, replace: bool = True) -> DataFrame:
    """Register the training view over the feature table at once; returns the column roles.

    Without ``replace`` an existing view stays as it is.
    """
    spark = features.sparkSession
    roles = column_roles(drop_other_targets)
    view = features.select(*[n for n, _ in roles])
    for name in (TRAINING_VIEW_NAME, f"{TRAINING_VIEW_NAME}_v{TRAINING_VIEW_VERSION}"):
        if replace or not spark.catalog.tableExists(name):
            view.createOrReplaceTempView(name)
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("role", T.StringType())])
    return spark.createDataFrame(roles, schema)
