"""Readers for the landed input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reads use declared schemas so a drifting file fails loudly instead of being
re-inferred, and so column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questionnaire_spark import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = schemas.INPUT_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def export_members(spark: SparkSession, tables_dir: str, partitions: int | None = None
                   ) -> DataFrame:
    """Landed archive members.

    ``partitions`` deals them out anew before they are parsed, which helps with
    a landing of a few large row groups; it moves all content once.
    """
    members = read_table(spark, tables_dir, "export_members")
    return members.repartition(partitions, "export_id", "member_pos") if partitions else members


def exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exports")


def project_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "project_listing")


def store_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_entities")


def firms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "firms")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")
