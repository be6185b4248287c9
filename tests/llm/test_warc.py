"""WARC archive tests. All pages are synthetic, and some archives are intentionally corrupted."""

import hashlib
import struct
from collections import Counter

import duckdb
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpora import (
    collect_row_counts,
    generate_text,
    with_conflicting_columns,
)
from troygram.llm.queries import ARCHIVED_PAGES_SQL, archived_pages, read_corpus_table
from troygram.llm.warc import read_archives, restore_pages, write_archives
from troygram.llm.warc_format import read_records

PAGE_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(rows: list[tuple]) -> Counter:
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        ]
        canonical_id = (
            min(matching_ids, default=None) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
    return expected


def test_edge_case_pages_round_trip(spark, tmp_path, either_join):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 9
    rows = [
        (n, f"https://a.example/{n}", "x" * size)
        for n, size in enumerate([99, 99, 100, 100])
    ]
    rows += [
        (9, None, warc_like_html),
        (7, "", warc_like_html),
        (7, "", warc_like_html),
        (None, "https://é.test", warc_like_html),
    ]
    rows += [(None, None, "y" * 200)] * 2 + [
        (20, None, None),
        (21, None, generate_text(1, 300_000)),
    ]
    archive_dir = str(tmp_path / "with blank")
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)), archive_dir
    )
    assert collect_row_counts(
        read_archives(spark, archive_dir), *SUMMARY_COLUMNS
    ) == expected_records(rows)
    restored = collect_row_counts(restore_pages(spark, archive_dir))
    assert restored == Counter((*row[:2], row[2] or "") for row in rows)


def test_url_encoding_prevents_header_injection(spark, root):
    write_archives(
        spark.createDataFrame([(1, "a b\r\nPage-ID: 2", "")], PAGE_SCHEMA), root
    )
    records = collect_row_counts(read_archives(spark, root), "page_id", "url")
    assert records == {(1, "a%20b%0D%0APage-ID:%202"): 1}


def test_files_start_with_zstd_dictionary_and_records_decompress_independently(
    spark, sample_dir, tmp_path
):
    write_archives(
        read_corpus_table(spark, sample_dir, "pages"), str(tmp_path), file_bytes=100_000
    )
    index = spark.read.parquet(str(tmp_path / "index")).collect()
    assert len({entry.file for entry in index}) > 1
    size_without_dictionary = 0
    for entry in index:
        data = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and entry.url.encode() in record
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < 0.8 * size_without_dictionary
    with (tmp_path / entry.file).open("rb") as file:
        assert next(read_records(file, entry.offset))[0]["page-id"] == str(
            entry.page_id
        )


def test_ignores_orphan_files_and_raises_on_truncation_or_overwrite(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "u", generate_text(n, 50)) for n in range(5)], PAGE_SCHEMA
    ).coalesce(1)
    write_archives(pages, str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.zst")
    (tmp_path / "pages-of-a-failed-attempt.warc.zst").write_bytes(
        archive_path.read_bytes()
    )
    assert read_archives(spark, str(tmp_path)).count() == 5
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages, str(tmp_path))
    archive_path.write_bytes(archive_path.read_bytes()[:-30])
    with pytest.raises(PythonException, match="DamagedArchiveError"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input(spark, root):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), root)
    assert read_archives(spark, root).collect() == []


def test_query_matches_reference_on_sample_data_with_duplicates(
    spark, sample, tmp_path
):
    rows = sample("pages", "page_id", "url", "html")
    rows += [(-page_id - 1, url, html) for page_id, url, html in rows[::5]]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    pages = duckdb.read_parquet(f"{tmp_path}/pages.parquet/*.parquet")
    sql_result = Counter(pages.query("pages", ARCHIVED_PAGES_SQL).fetchall())
    assert (
        collect_row_counts(archived_pages(spark, str(tmp_path)))
        == sql_result
        == expected_records(rows)
    )
