"""Test WARC reading and writing with round trips and manually built or inspected files."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tellerwatch.llm import jobs, warc
from tellerwatch.llm.warc_streams import Chunk, WarcError, read_stream, write_stream
from tellerwatch.sources.folders import Folder
from tests.llm.corpus import generate_text, table, with_clashing_columns
from tests.making import create_df

RESOURCE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\ncontent-length: 5\r\n"
    b"\r\nhello\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    records = Counter()
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, data in payloads
            if data == payload and other_id is not None
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        records[page_id, len(payload), digest(payload), *type_and_ref] += 1
    return records


def create_pages_df(spark, rows: list[tuple]):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return with_clashing_columns(
        create_df(spark, records, "page_id bigint, url string, html string")
    )


def test_sample_pages_round_trip(spark, sample_dir):
    actual = jobs.archived_pages(spark, sample_dir).collect()
    rows = [tuple(row.values()) for row in table(sample_dir, "pages")]
    assert Counter(row[:5] for row in actual) == expected_records(rows)


@pytest.mark.parametrize("least", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, least):
    # The second page's URL attempts header injection, and its body mimics a WARC record.
    rows = [
        (1, None, None),
        (
            2,
            "http://a.test/é\r\nContent-Length: 0",
            f"\r\n\r\n{RESOURCE_RECORD.decode()}",
        ),
        (3, "", ""),
        *((page_id, "http://a.test/", "same é 🙂") for page_id in (4, 9, 9, 5, None)),
        (10, "http://a.test/long", generate_text(0, 100_000)),
    ]
    chunks_df = warc.pages_to_chunks(
        create_pages_df(spark, rows), min_revisit_bytes=least, chunk_bytes=1000
    )
    archives = warc.write_archives(
        chunks_df, Folder(spark, str(tmp_path / "a b")), "archives"
    )
    actual = warc.describe_records(
        warc.read_chunks(archives, chunk_bytes=777)
    ).collect()
    assert Counter(row[:5] for row in actual) == expected_records(rows, least)
    assert all(row.digest_matches for row in actual)


def test_chunks_have_running_digests_and_rewrite_to_identical_content(spark, tmp_path):
    output_dir = Folder(spark, str(tmp_path))
    pages_df = create_pages_df(spark, [(1, "u", "abcdefgh"), (2, "v", "")])
    source_df = warc.pages_to_chunks(
        pages_df, datetime(2025, 1, 2, tzinfo=UTC)
    ).coalesce(1)
    chunks_df = warc.read_chunks(
        warc.write_archives(source_df, output_dir, "first"), chunk_bytes=3
    )
    assert set(
        chunks_df.select("chunk_no", "is_last", "data", "payload_digest").collect()
    ) == {
        (0, False, b"abc", digest(b"abc")),
        (1, False, b"def", digest(b"abcdef")),
        (2, True, b"gh", digest(b"abcdefgh")),
        (0, True, b"", digest(b"")),
    }
    warc.write_archives(chunks_df, output_dir, "second")
    first, second = (path.read_bytes() for path in tmp_path.glob("*/*.warc.gz"))
    assert gzip.decompress(first) == gzip.decompress(second)
    member = zlib.decompressobj(wbits=31).decompress(first)
    assert (
        member.count(b"WARC/1.1\r\n") == 1
        and b"WARC-Date: 2025-01-02T00:00:00Z\r\n" in member
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(source_df, output_dir, "first")


def test_reads_third_party_archives_and_reports_corrupt_filename(spark, tmp_path):
    Path(tmp_path, "plain.warc").write_bytes(RESOURCE_RECORD)
    (actual,) = warc.describe_records(
        warc.read_chunks(Folder(spark, str(tmp_path)))
    ).collect()
    assert actual[:6] == (None, 5, digest(b"hello"), "resource", None, "<urn:x:1>")
    Path(tmp_path, "cut.warc.gz").write_bytes(gzip.compress(RESOURCE_RECORD)[:-20])
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_chunks(Folder(spark, str(tmp_path))).collect()


def test_salvage_recovers_records_before_corruption_and_reports_filename(
    spark, tmp_path
):
    # These files are corrupted on purpose for the test.
    valid_member = gzip.compress(RESOURCE_RECORD)
    files = {
        "cut.warc.gz": valid_member * 2 + valid_member[:-20],
        "garbled.warc.gz": valid_member * 2 + valid_member[:10] + b"\xff" * 40,
        "short.warc": RESOURCE_RECORD * 2 + RESOURCE_RECORD[:-6],
    }
    for name, content in files.items():
        Path(tmp_path, name).write_bytes(content)
    chunks_df = warc.read_chunks(
        Folder(spark, str(tmp_path)), chunk_bytes=2, salvage=True
    )
    records = warc.describe_records(chunks_df).collect()
    assert [row.payload_digest for row in records] == [digest(b"hello")] * 6
    errors = sorted(
        row.damage for row in chunks_df.filter("damage IS NOT NULL").collect()
    )
    assert all(name in error for name, error in zip(files, errors, strict=True))


def test_empty_input_produces_no_records(spark, tmp_path):
    chunks_df = warc.pages_to_chunks(create_pages_df(spark, []))
    archives = warc.write_archives(chunks_df, Folder(spark, str(tmp_path)), "archives")
    assert warc.describe_records(warc.read_chunks(archives)).count() == 0


def test_large_record_streams_with_bounded_memory():
    block = bytes(1 << 18)
    count = 256
    buffer = io.BytesIO()
    headers = {"Content-Length": str(len(block) * count)}
    tracemalloc.start()
    chunks = (Chunk("r", n, n == count - 1, headers, b"", block) for n in range(count))
    write_stream(chunks, buffer, 1)
    buffer.seek(0)
    size = max(
        chunk.payload_bytes for chunk in read_stream(gzip.open(buffer), len(block))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == len(block) * count > 16 * peak


@pytest.mark.parametrize(
    "damaged",
    [RESOURCE_RECORD[:30], RESOURCE_RECORD[:-6], b"<html>", b"WARC/1.1\r\n\r\n"],
)
def test_read_stream_rejects_corrupt_input(damaged):
    with pytest.raises(WarcError):
        list(read_stream(io.BytesIO(damaged), 10))


@pytest.mark.parametrize("numbers", [[1], [0], [0, 0]])
def test_write_stream_rejects_incomplete_records(numbers):
    with pytest.raises(WarcError):
        write_stream(
            [Chunk("r", n, False, {}, b"", b"x") for n in numbers], io.BytesIO(), 1
        )
