"""From raw documents to encoded training data, in five stages.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before
kept, and returns a DataFrame. ``run`` writes each result as Parquet and reads it again,
so that a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import read_table
from shopflow.llm.jaccard import one_of_each_class
from shopflow.llm.mixing import repeat_by_copies
from shopflow.llm.pieces import encode_pieces
from shopflow.llm.pii import mask_personal_data
from shopflow.llm.toxicity import learn_lexicon, without_toxic
from shopflow.session import new_run_dir

#: Shares of tokens that training should see, by domain. What the lexicon left of toxic text goes.
TARGETS = {"good": 0.94, "poor": 0.06, "toxic": 0.0}


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels doesn't call toxic."""
    lexicon = learn_lexicon(docs, read_table(spark, tables_dir, "labels"))
    return without_toxic(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_class(docs, width=5, threshold=80)


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every good document at least once, and as much poor text as the targets allow."""
    return repeat_by_copies(docs, read_table(spark, tables_dir, "labels"), TARGETS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as SentencePiece ids, with a tenth of the merges passed over, in each copy others."""
    return encode_pieces(docs, dropout=0.1, seed=1, keep=["doc_id", "lang", "source"], key=["doc_id", "copy"])


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("personal data", mask_identifiers), ("mixing", mix_domains), ("encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the documents of a folder of tables."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
