"""Write web pages to dictionary-compressed WARC files and read them back.

Executors stream the files directly, so the folder must be on shared storage: a mounted path or a
URI supported by PyArrow's file systems. Each task attempt writes its own files. The index is
committed by Spark and lists only files from successful attempts, so retries cause no duplicates.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from troygram.llm import warc_format
from troygram.llm.arrays import objects, iter_text_batches
from troygram.llm.steps import join_materialized, materialize_with_cleanup
from troygram.runtime import get_shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length: *(\d+)", re.IGNORECASE)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:invalid"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SAMPLE_BYTES_PER_RECORD = 2**14
_BATCH_BYTES = 2**22
_INDEX_BATCH_SIZE = 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_records: int = 1000,
    dictionary_bytes: int = 112_640,
    file_bytes: int = 10**9,
    level: int = 3,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a folder with no archive yet.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: rows with the minimum id become response records
    and the rest become revisit records. Null ids sort last and cannot be the target of a revisit.
    Spaces and control characters in URLs are percent-encoded.

    The dictionary is trained on the first 16 KiB of at most ``dictionary_records`` records, sampled
    by hash. ``<folder>/index`` lists each record's ``file``, ``offset`` and ``length``.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    metadata = materialize_with_cleanup(payloads.drop("payload"), "payload-digests")
    originals = materialize_with_cleanup(
        _find_revisit_originals(metadata, min_revisit_bytes), "revisited-pages"
    )

    def deduplicate_payloads(df: DataFrame, like: DataFrame) -> DataFrame:
        is_revisit = F.isnotnull("first_id") & ~F.col("page_id").eqNullSafe(
            F.col("first_id")
        )
        return join_materialized(df, originals, "digest", like=like).select(
            "page_id",
            "url",
            "digest",
            "size",
            F.when(~is_revisit, F.col("payload")).alias("payload"),
            "first_id",
            "first_url",
        )

    sample_key = F.xxhash64("page_id", "url") / 2.0**64 + 0.5
    is_sampled = sample_key * metadata.count() <= dictionary_records
    truncated = payloads.where(is_sampled).withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES_PER_RECORD)
    )
    sample_df = (
        deduplicate_payloads(truncated, metadata.where(is_sampled))
        .orderBy(sample_key)
        .limit(dictionary_records)
    )
    samples = [
        record
        for _, _, record in _serialize_pages(sample_df.toArrow().to_batches(), date)
    ]
    dictionary = warc_format.train_dictionary(
        [_build_warcinfo_record("", date), *samples], dictionary_bytes
    )

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        filesystem, root = _resolve_filesystem(folder)
        compress = warc_format.create_record_compressor(dictionary, level).compress
        records = _serialize_pages(batches, date)
        for first in records:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(
                f"{root}/{name}", None, _BATCH_BYTES
            ) as file:
                file.write(warc_format.build_dictionary_frame(dictionary))
                file.write(compress(_build_warcinfo_record(name, date)))
                for page_id, url, record in chain([first], records):
                    yield page_id, url, name, file.tell(), file.write(compress(record))
                    if file.tell() >= file_bytes:
                        break

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(write_files(batches), _INDEX_BATCH_SIZE):
            yield _to_record_batch(entries, _INDEX_SCHEMA)

    index = deduplicate_payloads(payloads, metadata).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per response or revisit record. A corrupt or truncated file fails the job.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id),
    ``payload_bytes`` and ``payload_digest`` (of the full payload, even for revisits), and
    ``payload`` (populated only for responses, and only if ``with_payloads`` is set).
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows, size, n_read = [], 0, 0
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                for fields, block in warc_format.read_records(file):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_record_to_row(fields, block, with_payloads))
                        size, n_read = size + len(block), n_read + 1
                    if size >= _BATCH_BYTES:
                        yield _to_record_batch(rows, _RECORD_SCHEMA)
                        rows, size = [], 0
            if n_read != entry["count"]:
                raise warc_format.DamagedArchiveError(f"{entry['file']} lacks records")
            if rows:
                yield _to_record_batch(rows, _RECORD_SCHEMA)

    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    manifest = index.groupBy("file").count().repartition(get_shuffle_partitions(spark))
    return manifest.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived ``page_id``, ``url`` and ``html``, resolving revisits to originals."""
    records = materialize_with_cleanup(read_archives(spark, folder), "archived-records")
    responses, revisits = (
        records.where(predicate("refers_to")) for predicate in (F.isnull, F.isnotnull)
    )
    originals = responses.join(
        revisits.select(
            F.col("refers_to").alias("page_id"), "payload_digest"
        ).distinct(),
        ["page_id", "payload_digest"],
    ).select("payload_digest", "payload")
    resolved = join_materialized(
        revisits.drop("payload"),
        materialize_with_cleanup(originals.distinct(), "originals"),
        "payload_digest",
    )
    return responses.unionByName(resolved).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _find_revisit_originals(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the minimum page id and its URL for each duplicated payload."""
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    return (
        metadata.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
        .select("digest", "first.*")
        .toDF("digest", "first_id", "first_url")
    )


def _serialize_pages(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[tuple]:
    """Yield each row's id, URL and serialized record. Rows with a null payload become revisits."""
    for batch in iter_text_batches(batches, "payload", _BATCH_BYTES):
        columns = (
            column.to_pylist() if pa.types.is_integer(column.type) else objects(column)
            for column in batch.columns
        )
        for page_id, url, digest, size, payload, first_id, first_url in zip(*columns):
            fields = {
                "WARC-Type": "revisit" if payload is None else "response",
                "WARC-Record-ID": _record_id(page_id, url, digest, date),
                "WARC-Date": date,
                "WARC-Target-URI": _target_uri(url),
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            if payload is None:
                fields |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(first_id, first_url, digest, date),
                    "WARC-Refers-To-Target-URI": _target_uri(first_url),
                    "WARC-Refers-To-Date": date,
                    "Refers-To-Page-ID": first_id,
                }
            yield page_id, url, warc_format.serialize(
                fields, _HTTP_HEADER_TEMPLATE % size + (payload or b"")
            )


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.serialize(
        fields, b"software: troygram\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_to_row(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    record_type = fields["warc-type"]
    url = fields["warc-target-uri"]
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    size = len(payload)
    if record_type == "revisit":
        size = int(_CONTENT_LENGTH_PATTERN.search(http_headers)[1])
        payload = None
    elif hashlib.sha256(payload).hexdigest() != digest:
        raise warc_format.DamagedArchiveError(
            f"{fields['warc-record-id']} has another digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = None if url == _UNKNOWN_URL else url
    return (
        page_id,
        url,
        record_type,
        refers_to,
        size,
        digest,
        payload if with_payload else None,
    )


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _target_uri(url: str | None) -> str:
    return (
        _UNKNOWN_URL
        if url is None
        else _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema)


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and root path for ``folder``.

    Spark paths are not percent-encoded, so a local path must not be parsed as a URI.
    """
    if urlsplit(folder).scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:(//)?", "", folder)
    return pyarrow.fs.FileSystem.from_uri(folder)
