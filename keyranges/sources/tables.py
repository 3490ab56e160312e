"""Declared schemas of the document-store exports and readers for them.

Reading with a declared schema (rather than inferring one) keeps the key
columns string-typed and fails fast when an export changes shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

#: Schemas of the exported collections and plan tables, as Spark DDL.
SCHEMAS = {
    "collection_docs": (
        "_id string, pk string, storeId string, doc_type string, _version bigint, "
        "_ts timestamp_ntz, ingested_at timestamp_ntz, amount decimal(12,2), "
        "tags array<string>, attrs struct<color:string,size:int,region:string>, "
        "body string"),
    "store_docs": (
        "_id string, storeId string, sku string, qty int, price decimal(10,2), "
        "updated_at timestamp_ntz, ingested_at timestamp_ntz, "
        "bin struct<aisle:int,shelf:string>, labels array<string>, note string"),
    "range_plans": (
        "plan_id bigint, config_id bigint, collection string, key_field string, "
        "range_seq int, min_key string, max_key string, planned_count bigint, "
        "created_at timestamp_ntz"),
    "read_options": (
        "config_id bigint, collection string, partitioner string, "
        "option_name string, option_value string, set_at timestamp_ntz"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def filtered_scan(spark: SparkSession, path: str, format: str = "parquet",
                  where: Column | str | None = None, schema: str | None = None) -> DataFrame:
    """Load a table with an optional match filter.

    The filter is part of the scan: Catalyst pushes comparisons and ``IN``
    lists into the Parquet reader, so row groups that cannot match are skipped.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df if where is None else df.where(where)
