"""Jobs over a folder of tables, one per operator, each over the whole table it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.byte_bpe import encode_documents
from tripledger.llm.decontamination import benchmark_matches
from tripledger.llm.host_quality import judge_documents
from tripledger.llm.lexical_search import best_documents
from tripledger.llm.licenses import find_licenses
from tripledger.llm.near_duplicates import near_duplicates
from tripledger.llm.personal_data import find_personal_data
from tripledger.llm.sharding import place_documents
from tripledger.llm.spelling_variants import spelling_variants
from tripledger.llm.token_counts import count_tokens
from tripledger.llm.token_files import store_corpus
from tripledger.llm.vector_search import top_products
from tripledger.sources.tables import read_table

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = [f"shard-{number:04d}" for number in range(256)]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether its own rules and its host keep it."""
    rows = judge_documents(read_table(spark, data_dir, DOCUMENTS), ["doc_id"])
    return rows.select("document.doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols",
                       "rules.n_dup_lines", "rules.n_repeat_words", "rules.base_failed", "kept",
                       "host_failure_rate")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and the one document kept of each group."""
    return near_duplicates(read_table(spark, data_dir, DOCUMENTS))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return (find_personal_data(read_table(spark, data_dir, DOCUMENTS))
            .withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each document in tokens, and whether it exceeds a context window."""
    return count_tokens(read_table(spark, data_dir, DOCUMENTS), tokenizer_file(PIECE_MODEL))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of each document."""
    return place_documents(read_table(spark, data_dir, DOCUMENTS), SHARDS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with up to a tenth of their characters changed."""
    return benchmark_matches(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that documents are, or give notice of."""
    return find_licenses(read_table(spark, data_dir, DOCUMENTS))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    rows = encode_documents(read_table(spark, data_dir, DOCUMENTS), tokenizer_file(BYTE_RANKS))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    return store_corpus(spark, read_table(spark, data_dir, DOCUMENTS), tokenizer_file(BYTE_TOKENIZER))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hundredth vector, the ten with the highest inner product."""
    return top_products(read_table(spark, data_dir, EMBEDDINGS), F.col("vec_id") % 100 == 0)


def variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, with the frequent word that each rare one is a variant of."""
    return spelling_variants(read_table(spark, data_dir, DOCUMENTS))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return best_documents(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))
