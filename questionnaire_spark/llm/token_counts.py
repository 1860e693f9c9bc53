"""Token counts of documents, from a cache of counts by content."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questionnaire_spark.llm.pieces import encode_texts, file_encoder
from questionnaire_spark.llm.tables import stored, whole_text

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file; counts of another version are never reused."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def _counter(path: str, version: str):
    def count(batches):
        for batch in batches:
            counts = [n for _, n in encode_texts(batch.column("text"),
                                                  file_encoder(path))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * batch.num_rows, pa.string()), batch.column("digest"),
                 pa.array(np.concatenate(counts) if counts else [], pa.int64())],
                ["tokenizer", "digest", "n_tokens"])
    return count


def read_cache(spark, cache_path: str) -> DataFrame:
    """The counts stored so far; empty before the first run."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(cache_path)
    if not hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)


def fill_cache(documents: DataFrame, cache_path: str, tokenizer_path: str) -> DataFrame:
    """Encode the texts that the cache lacks and append their counts to it.

    Returns (doc_id, digest, n_bytes) of every row.
    """
    version = tokenizer_version(tokenizer_path)
    texts = documents.select("doc_id", whole_text().alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    known = stored(texts.select("doc_id", "digest",
                                F.octet_length("text").cast("bigint").alias("n_bytes")), "digests")
    cached = read_cache(documents.sparkSession, cache_path).where(F.col("tokenizer") == version)
    misses = (known.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
              .join(cached, "digest", "left_anti")
              .withColumnRenamed("digest", "missing"))
    # the ids are the side that is hashed, so texts are moved once and not sorted
    chosen = texts.join(misses.hint("shuffle_hash"),
                        F.col("doc_id").eqNullSafe(F.col("first_id"))
                        & (F.col("digest") == F.col("missing")), "left_semi")
    (chosen.select("text", "digest")
     .mapInArrow(_counter(tokenizer_path, version), CACHE_SCHEMA)
     .write.mode("append").parquet(cache_path))
    return known


def count_tokens(documents: DataFrame, cache_path: str, tokenizer_path: str) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_bytes, n_tokens.

    Texts are known by the SHA-256 of their UTF-8 bytes (null counts as empty;
    nothing else is normalised, since it would change the count). Digests that
    the cache lacks for this tokenizer's version are encoded once each, however
    many documents share them, and appended to it. A run that fails between
    the two leaves counts that the next run finds. Two runs that append the
    same digest at once do no harm: repeated entries are read as one. The
    tokenizer treats special strings within texts as it does by default and
    adds none. Rows without a doc_id are counted like others. Other columns of
    ``documents`` are ignored.
    """
    known = fill_cache(documents, cache_path, tokenizer_path)
    counts = (read_cache(documents.sparkSession, cache_path)
              .where(F.col("tokenizer") == tokenizer_version(tokenizer_path))
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return known.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
