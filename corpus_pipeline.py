"""Build training sequences from raw documents: filter, deduplicate at three levels, and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``; ``sf_dir`` is the input
table directory. All stages but the last preserve their input columns, including extra ones. Nulls,
ties and duplicate rows are handled as each operator documents, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.llm.line_dedup import drop_duplicate_lines
from troygram.llm.packing import pack_documents
from troygram.llm.quality import drop_low_quality, fit_quality_model
from troygram.llm.queries import BYTE_VOCABULARY, END_OF_DOCUMENT, read_corpus_table
from troygram.llm.repeated_spans import drop_repeated_spans
from troygram.llm.simhash import drop_near_duplicates
from troygram.llm.steps import materialize_with_cleanup
from troygram.llm.tokens import resolve_vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rules or by a tree model fit on the labels in ``sf_dir``."""
    training_dfs = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, fit_quality_model(*training_dfs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents that become empty."""
    return drop_duplicate_lines(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans of 100 bytes or more, and drop documents that become empty."""
    return drop_repeated_spans(docs, min_bytes=100)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return each piece with its token ids and CRC32."""
    pieces = pack_documents(
        docs, resolve_vocabulary_path(BYTE_VOCABULARY), END_OF_DOCUMENT, window=2048
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir), name)
    return docs
