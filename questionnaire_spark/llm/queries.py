"""Document jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questionnaire_spark.llm import (byte_bpe, exact_dedup, fingerprints, ngram_join, packing,
                                     personal_data, suffix_dedup, token_alignment, token_counts,
                                     toxicity, url_rules, warc)
from questionnaire_spark.llm.tables import documents
from questionnaire_spark.session import new_run_dir

#: Date written to the records of pages, for which the tables hold none.
CAPTURE_DATE = "2025-01-01T00:00:00Z"

#: Longest documents, in tokens, that fit the context of the models trained on them.
TOKEN_LIMIT = 1024

#: Which addresses may be used: a verdict, a host with its subdomains, and how the path begins.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"),
             ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_dedup.find_duplicates(documents(spark, tables)).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    tokenizer = byte_bpe.tokenizer_json(
        byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    return byte_bpe.round_trip(documents(spark, tables), tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "split_characters")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack_documents(documents(spark, tables), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds TOKEN_LIMIT.

    The lower half of the doc_id range is taken as an earlier load, whose counts
    the cache holds when all documents are counted.
    """
    docs, tokenizer = documents(spark, tables), tokenizer_file("byte_bpe_50k.json")
    cache = new_run_dir(spark, "token-cache")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    token_counts.fill_cache(docs.where(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2),
                            cache, tokenizer)
    counts = token_counts.count_tokens(docs, cache, tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    compared = fingerprints.compare_with_next(documents(spark, tables))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it is read back from the web archives that it was written to."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    manifest = warc.write_archives(pages, warc.archive_folder(spark), CAPTURE_DATE)
    return warc.read_archives(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is to be labelled toxic, with the examples that say so."""
    return toxicity.score_toxicity(documents(spark, tables),
                                   spark.read.parquet(f"{tables}/labels.parquet"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data, and how much of it fits the patterns."""
    found = personal_data.find_personal_data(
        documents(spark, tables).select("doc_id", "text"))
    fitting = F.filter("spans", lambda s: s["pattern"])

    def listed(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind):
        own = F.filter(fitting, lambda s: s["kind"] == kind)
        return F.size(own).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number_of, personal_data.KINDS), F.sha2(listed(fitting), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents links of high similarity connect, by the smallest doc_id among them."""
    return ngram_join.link_documents(documents(spark, tables))


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without the long passages that occur more than once."""
    return suffix_dedup.remove_repeats(documents(spark, tables))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual those matches are."""
    return token_alignment.align_tokens(documents(spark, tables),
                                        tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address may be used, and the rule that says so."""
    return url_rules.judge_urls(spark.read.parquet(f"{tables}/pages.parquet"),
                                url_rules.write_rules(spark, URL_RULES))
