"""Declared schemas of the raw catalog tables and a reader that applies them.

Reading with a declared schema keeps jobs from depending on inference and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "table_crawls": (
        "crawl_id bigint, service string, path string, status int, "
        "fetched_at timestamp, landed_at timestamp, body string, error string"
    ),
    "entity_pages": (
        "page_id bigint, kind string, path string, status int, "
        "fetched_at timestamp, landed_at timestamp, body string"
    ),
    "entity_envelopes": (
        "envelope_id bigint, kind string, landed_at timestamp, data array<map<string,string>>"
    ),
    "crawl_manifest": "service string, prefix string, table_name string",
    "catalog_listing": "namespace string, tableName string, isTemporary boolean",
    "table_descriptions": "Table_Description string, Schema_name string",
    "table_domains": "Schema_name string, Domain string",
    "table_owners": "Schema_name string, Owner string",
    "update_lists": (
        "batch_id bigint, recorded_at timestamp, schema_names array<string>, epochs array<double>"
    ),
    "view_columns": (
        "view_column_id bigint, landed_at timestamp, view_fqn string, position int, name string, "
        "dataType string, fullyQualifiedName string"
    ),
    "department_overrides": "User_Name string, department string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
