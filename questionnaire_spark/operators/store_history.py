"""What each sync wrote to the keyed store, and the store as it stood after any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questionnaire_spark import functions as qf
from questionnaire_spark import schemas
from questionnaire_spark.operators.snapshots import (
    STORE_KEYS, as_store_rows, typed_store, version_deltas,
)

#: Columns that a write sets, beside the keys.
WRITTEN = schemas.PROJECT_COLUMNS
HISTORY_COLUMNS = ("version", *STORE_KEYS, "inserted", *WRITTEN,
                   *(f"old_{c}" for c in WRITTEN), "old_review_flag")


def store_writes(members: DataFrame, store: DataFrame) -> DataFrame:
    """Every row that syncing the archives one by one writes, with the row it replaced.

    ``version`` is the archive's export_id; the old columns are null where the key is new
    (``inserted``). A snapshot row is written when the store has no equal row under its
    key. All keys are followed at once: under one key, the store holds what the key's
    previous snapshot row said, and before the first what ``store`` holds. So each row
    needs only the one before it, and the history of a key is as long as the number of
    archives that changed its project. A project that returns to an earlier entity finds
    its old row there, which is written only if it differs.
    """
    values = F.struct(*WRITTEN)
    base = typed_store(store).select(*STORE_KEYS, values.alias("_stored"),
                                     F.col("review_flag").alias("_flag"), F.lit(True).alias("_held"))
    changes = version_deltas(members).select(F.col("export_id").alias("version"), *STORE_KEYS,
                                             values.alias("_new"))
    key = Window.partitionBy(*STORE_KEYS).orderBy("version")
    followed = (changes.join(base, STORE_KEYS, "left")
                .withColumn("_nth", F.row_number().over(key))
                .withColumn("_old", F.when(F.col("_nth") == 1, F.col("_stored"))
                            .otherwise(F.lag("_new").over(key)))
                .withColumn("inserted", (F.col("_nth") == 1) & F.col("_held").isNull())
                .withColumn("_write", F.col("inserted")
                            | ~F.col("_new").eqNullSafe(F.col("_old"))))
    # a row loses its flag when it is first written
    earlier = F.count_if("_write").over(key.rowsBetween(Window.unboundedPreceding, -1))
    return (followed.withColumn("old_review_flag", F.when(earlier == 0, F.col("_flag")))
            .where("_write")
            .select("version", *STORE_KEYS, "inserted", *[F.col(f"_new.{c}") for c in WRITTEN],
                    *[F.col(f"_old.{c}").alias(f"old_{c}") for c in WRITTEN], "old_review_flag"))


def store_as_of(store: DataFrame, writes: DataFrame, version: int | None = None) -> DataFrame:
    """The store after ``version``, from its first state and the history of its writes.

    Without a version, all writes count. Rows that were written carry no write time.
    """
    if version is not None:
        writes = writes.where(F.col("version") <= version)
    last = (writes.groupBy(*STORE_KEYS)
            .agg(F.max_by(F.struct(*WRITTEN), "version").alias("r"))
            .select(*STORE_KEYS, "r.*"))
    kept = typed_store(store).join(last.select(*STORE_KEYS), STORE_KEYS, "left_anti")
    return kept.unionByName(as_store_rows(last, F.lit(None)))


def store_before(store: DataFrame, writes: DataFrame, version: int) -> DataFrame:
    """``store``, which holds all ``writes``, taken back to how it was before ``version``.

    Needs only the later part of the history: each key gets back the row that its first
    write since then replaced, or disappears if that write inserted it.
    """
    first = (writes.where(F.col("version") >= version).groupBy(*STORE_KEYS)
             .agg(F.min_by(F.struct("inserted", "old_review_flag",
                                    *[F.col(f"old_{c}").alias(c) for c in WRITTEN]), "version")
                  .alias("r")))
    restored = as_store_rows(first.where("not r.inserted").select(*STORE_KEYS, "r.*"), F.lit(None))
    flags = first.select(*[F.col(k).alias(f"_{k}") for k in STORE_KEYS],
                         F.col("r.old_review_flag").alias("_flag"))
    restored = (restored.join(flags, qf.null_safe_equal(
        [restored[k] for k in STORE_KEYS], [flags[f"_{k}"] for k in STORE_KEYS]))
        .withColumn("review_flag", F.col("_flag")).select(*schemas.STORE_COLUMNS))
    return store.join(first.select(*STORE_KEYS), STORE_KEYS, "left_anti").unionByName(restored)
