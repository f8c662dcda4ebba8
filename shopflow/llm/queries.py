"""Jobs over the tables of a folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.clustering import cluster_vectors
from shopflow.llm.common import in_fold, read_table
from shopflow.llm.decontamination import find_benchmark
from shopflow.llm.jaccard import near_duplicate_classes
from shopflow.llm.language_model import score_texts
from shopflow.llm.mixing import DOMAINS, mix_documents
from shopflow.llm.neighbours import nearest_neighbours
from shopflow.llm.pieces import encode_pieces
from shopflow.llm.pii import find_personal_data
from shopflow.llm.quality import judge_quality
from shopflow.llm.repeats import remove_repeats
from shopflow.llm.search import search_ranked
from shopflow.llm.toxicity import learn_lexicon, score_toxicity
from shopflow.llm.warc import read_archives, write_archives
from shopflow.session import new_run_dir


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the lexicon learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, tables_dir, "labels"), folds=5)
    return score_toxicity(docs, lexicon).select(
        "doc_id", in_fold(F.col("doc_id"), 5).alias("held_out"), "score", "predicted", "n_hits")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "failed_rules")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read all records back and report them."""
    folder = new_run_dir(spark, "page-archive")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a tenth of the merges passed over."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), dropout=0.1, seed=1)


#: Shares of tokens by domain that document_rates aims at.
TARGETS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text meet their shares."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "labels"), TARGETS)
    return mixed.select("doc_id", "n_tokens", *[F.get("posterior", F.lit(i)).alias(f"p_{name}")
                                                for i, name in enumerate(DOMAINS)], "rate", "copies")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: nine tenths of the three-word shingles in common."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"), width=3, threshold=90)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under a model of nine tenths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"), folds=10)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), length=50)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with exact distances."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), count=8, rounds=10)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search_ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and how much of them."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")
