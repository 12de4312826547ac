"""From raw documents to token ids: rules, near duplicates, benchmark leaks, personal data, encoding.

Each stage takes the documents that the one before it kept, and its result is stored before the
next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import queries
from tripledger.llm.byte_bpe import encoded_and_decoded
from tripledger.llm.decontamination import benchmark_matches
from tripledger.llm.host_quality import judge_documents
from tripledger.llm.near_duplicates import near_duplicates
from tripledger.llm.personal_data import redact
from tripledger.llm.storage import small_batches, written
from tripledger.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    return judge_documents(docs, docs.columns).filter("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    dropped = written(near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matches = benchmark_matches(docs, read_table(spark, sf_dir, queries.BENCHMARK))
    return docs.join(written(matches.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced in their texts."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    path = queries.tokenizer_file(queries.BYTE_RANKS)
    small_batches(spark)
    rows = docs.select("doc_id", "lang", "source", "text", encoded_and_decoded(F.col("text"), path).alias("both"))
    same = F.col("both.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return rows.select("doc_id", "lang", "source", F.size("both.token_ids").cast("long").alias("n_tokens"),
                       "both.token_ids", same.alias("decodes"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", remove_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, queries.DOCUMENTS)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
