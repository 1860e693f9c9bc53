"""Snapshots as column-oriented JSON (``{column: {row_label: value}}``) and as JSON records.

Column-oriented JSON is one document, which would normally have to be
built and parsed whole in a single task. Here it is written as a sorted
text dataset, one line per (column, row) entry, whose part files
concatenated in name order are the document. Each entry line is indented by
``column index + 1`` spaces; JSON ignores that white space, so any JSON
reader still sees the same document, while :func:`read_column_json` reads
the lines in parallel and recovers every entry's column from its
indentation. The only piece gathered in one place is a one-row-per-column table
marking each column's first entry (the one without a leading comma).

Documents written by other tools (a single line, no indentation) are read by
:mod:`questionnaire_spark.sources.json_documents`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ENTRY = r'(?s)^( +)(,?)("(?:[^"\\]|\\.)*")\s*:\s*(.*)$'
_HEADER = r'(?s)^( +)(,?)("(?:[^"\\]|\\.)*")\s*:\s*\{\s*$'


def _json_value(c):
    # JSON text of one value; a null becomes the JSON literal null
    wrapped = F.to_json(F.struct(c.alias("v")))
    return F.when(c.isNull(), F.lit("null")).otherwise(
        F.regexp_extract(wrapped, r'(?s)^\{"v":(.*)\}$', 1))


def write_column_json(df: DataFrame, path: str, label: str) -> None:
    """Write ``df`` as one column-oriented JSON document under ``path``.

    ``label`` names the column whose text becomes the row label; labels must
    be unique. The output is a text dataset; its part files, in name order,
    form the document.
    """
    columns = df.columns
    spark = df.sparkSession
    lab = F.to_json(F.struct(F.col(label).cast("string").alias("l")))
    lab = F.regexp_extract(lab, r'(?s)^\{"l":(.*)\}$', 1)
    entries = df.select(lab.alias("label"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), _json_value(F.col(c)).alias("value"))
        for i, c in enumerate(columns)])).alias("e")).select("e.k", "label", "e.value")
    firsts = entries.groupBy("k").agg(F.min("label").alias("first_label"))
    entry_lines = (entries.join(F.broadcast(firsts), "k", "left")
                   .select("k", F.lit(1).alias("part"), "label",
                           F.concat(F.repeat(F.lit(" "), F.col("k") + 1),
                                    F.when(F.col("label") == F.col("first_label"), F.lit(""))
                                    .otherwise(F.lit(",")),
                                    F.col("label"), F.lit(":"), F.col("value")).alias("line")))
    frame_rows = [(-1, 0, "", "{")]
    for i, c in enumerate(columns):
        name = json.dumps(c, ensure_ascii=False)
        frame_rows.append((i, 0, "", " " * (i + 1) + ("," if i else "") + name + ":{"))
        frame_rows.append((i, 2, "", "}"))
    frame_rows.append((len(columns), 0, "", "}"))
    frame = spark.createDataFrame(frame_rows, "k int, part int, label string, line string")
    (entry_lines.unionByName(frame).orderBy("k", "part", "label")
     .select("line").write.mode("overwrite").text(path))


def read_column_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a document written by :func:`write_column_json` back into rows of ``schema``.

    Lines are parsed in parallel; entries are grouped by row label (at most
    one entry per column in a group) and each value is parsed to its
    declared type. Row labels are not data.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = spark.read.text(path)
    headers = (lines.where(F.col("value").rlike(_HEADER))
               .select((F.length(F.regexp_extract("value", _HEADER, 1)) - 1).alias("k"),
                       F.try_variant_get(F.try_parse_json(F.regexp_extract("value", _HEADER, 3)),
                                         "$", "string").alias("column")))
    entries = (lines.where(F.col("value").rlike(_ENTRY) & ~F.col("value").rlike(_HEADER))
               .select((F.length(F.regexp_extract("value", _ENTRY, 1)) - 1).alias("k"),
                       F.regexp_extract("value", _ENTRY, 3).alias("label"),
                       F.regexp_extract("value", _ENTRY, 4).alias("value")))
    named = entries.join(F.broadcast(headers), "k")
    rows = named.groupBy("label").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("m"))
    return rows.select(*[
        F.from_json(F.concat(F.lit('{"v":'), F.coalesce(F.col("m")[f.name], F.lit("null")),
                             F.lit("}")), StructType().add("v", f.dataType))["v"].alias(f.name)
        for f in schema.fields])


def write_records_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON records, one object per line (nulls written as null)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_records_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)
