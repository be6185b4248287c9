"""Queries that run each corpus operator on a Parquet table directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troygram.llm.chunked_bpe import encode_documents
from troygram.llm.language import fit_language_model, identify_language
from troygram.llm.line_dedup import remove_duplicate_lines
from troygram.llm.main_text import extract_main_text
from troygram.llm.neighbours import nearest_neighbours
from troygram.llm.packing import pack_documents
from troygram.llm.quality import fit_quality_model, evaluate_quality
from troygram.llm.repeated_spans import remove_repeated_spans
from troygram.llm.simhash import group_near_duplicates
from troygram.llm.tokens import resolve_vocabulary_path
from troygram.llm.warc import read_archives, write_archives
from troygram.runtime import create_scratch_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    archive_dir = create_scratch_dir(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, first_id, NULL) AS refers_to
    FROM (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id,
                 strlen(payload) >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_vocabulary_path(WORD_VOCABULARY), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        "lang",
        (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out"),
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, model).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate earlier text and hash the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.size("removed_lines").cast("long")
    return remove_duplicate_lines(docs).withColumn("n_removed", n_removed)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_vocabulary_path(BYTE_VOCABULARY), END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
