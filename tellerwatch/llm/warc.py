"""Read and write WARC archives as DataFrames of chunks, so large records fit in task memory.

Each row is one payload chunk, keyed by ``record_id`` and ``chunk_no``. The reader tracks the
cumulative payload length and digest, so a record's last chunk has the values for the full payload.
The writer accepts the same rows. Tasks stream files through ``pyarrow.fs`` because Spark's
binary file reader loads each file entirely into memory.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerwatch.functions.times import timestamp_literal, iso_text
from tellerwatch.llm.tasks import ship_library
from tellerwatch.llm.warc_streams import Chunk, WarcError, read_stream, write_stream
from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import Folder, materialize

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, headers map<string, string>, "
    "http_head binary, data binary, payload_bytes bigint, payload_digest string, damage string"
)
PAGE_ID_HEADER = "WARC-Page-ID"

_WRITTEN_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2048


def pages_to_chunks(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the chunks of one WARC record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id``
    becomes a response record, and the rest become revisit records that refer to it and have no
    payload. ``fetched_at`` defaults to the current time.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Control characters
    in a URL are replaced with ``%20``. Null IDs sort first. Duplicate rows are all written, with
    the same record ID. Other columns are ignored, and empty input produces no chunks.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce("url", F.lit("about:blank"))
    fetch_time = fetched_at or datetime.now(UTC)
    records = pages.select(
        "page_id",
        F.regexp_replace(url, r"[\x00-\x20]", "%20").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    duplicate_payloads = materialize(
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = F.expr("copies IS NOT NULL AND NOT page_id <=> keeper")
    http_head = F.concat(
        F.lit(_HTTP_HEAD), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("size"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": iso_text(timestamp_literal(fetch_time.replace(microsecond=0))),
        "WARC-Target-URI": F.col("url"),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("digest")),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("keeper")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length(http_head) + stored_bytes).cast("string"),
    }
    headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    starts = F.sequence(
        F.lit(1), F.greatest(stored_bytes, F.lit(1)), F.lit(chunk_bytes)
    )
    length = F.least(stored_bytes, F.lit(chunk_bytes))
    return (
        join_skewed(records, duplicate_payloads, ["digest", "size"], "left")
        .select(
            F.map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
            http_head.cast("binary").alias("http_head"),
            F.size(starts).alias("chunks"),
            F.transform(
                starts, lambda start: F.substring("payload", start, length)
            ).alias("parts"),
        )
        .select(
            "headers",
            "http_head",
            "chunks",
            F.posexplode("parts").alias("chunk_no", "data"),
        )
        .withColumn("record_id", F.col("headers")["WARC-Record-ID"])
        .withColumn("is_last", F.col("chunk_no") == F.col("chunks") - 1)
        .select(*_WRITTEN_COLUMNS)
    )


def write_archives(
    chunks: DataFrame, parent: Folder, name: str, level: int = 1
) -> Folder:
    """Atomically write the chunks as ``.warc.gz`` files in a new folder called ``name``.

    A record's chunks must be consecutive within one partition, as produced by `pages_to_chunks`
    and `read_chunks`. Each partition is written to a temporary file and renamed on completion,
    so a retried task overwrites its own output without duplicating records.
    """
    ship_library(chunks.sparkSession)
    staging = parent.new_child("_staging")
    write = partial(_write_partition, staging.create().uri, level)
    try:
        record_counts = chunks.select(*_WRITTEN_COLUMNS).mapInArrow(
            write, "records bigint"
        )
        record_counts.write.format("noop").mode("append").save()
        staging.move_to(parent / name)
    finally:
        staging.remove()
    return parent / name


def read_chunks(
    archives: Folder, chunk_bytes: int = CHUNK_BYTES, salvage: bool = False
) -> DataFrame:
    """Recursively read all ``.warc`` and ``.warc.gz`` files into rows of `CHUNK_SCHEMA`.

    A folder without archives returns no rows. A corrupt file fails the job with an error naming
    the file. With ``salvage``, the chunks before the error are returned instead, followed by a row
    with the error in ``damage``. A truncated record has no last chunk, so `describe_records`
    excludes it.
    """
    ship_library(archives.spark)
    reader = archives.spark.read.format("binaryFile")
    files = reader.load(
        archives.path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read = partial(
        _read_files,
        to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA)),
        chunk_bytes,
        salvage,
    )
    return files.select("_metadata.file_path").mapInArrow(read, CHUNK_SCHEMA)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the payload length and digest computed on read.

    A revisit takes its length and digest from the referenced record, whose page ID is returned as
    ``refers_to``. All three are null if that record is missing. ``digest_matches`` checks the
    digest against the one declared in the record's own header.
    """
    records = materialize(
        chunks.where("is_last")
        .withColumn(
            "headers", F.transform_keys("headers", lambda name, _: F.lower(name))
        )
        .selectExpr(
            "record_id",
            f"try_cast(headers['{PAGE_ID_HEADER.lower()}'] AS bigint) AS page_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-refers-to'] AS original",
            "headers['warc-payload-digest'] AS declared",
            "payload_bytes",
            "payload_digest",
        )
    )
    non_revisits = records.where("NOT record_type <=> 'revisit'")
    originals = non_revisits.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    ).dropDuplicates(["original"])
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = join_skewed(revisits, originals, ["original"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "upper(declared) = concat('SHA1:', payload_digest) AS digest_matches",
    )


def _record_id(page_id_column: str) -> Column:
    """Build a name-based UUID from the page ID and payload digest, stable across task retries."""
    md5_hex = F.md5(F.concat_ws("/", F.col(page_id_column).cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(hex_digest: str) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight characters."""
    hex_groups = (F.substring(hex_digest, start, 10) for start in (1, 11, 21, 31))
    encoded = (F.lpad(F.conv(hex_group, 16, 32), 8, "0") for hex_group in hex_groups)
    return F.translate(
        F.concat(*encoded),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _write_partition(
    folder_uri: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        Chunk(**row)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
        for row in batch.slice(start, _BATCH_ROWS).to_pylist(maps_as_pydicts="strict")
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    file_system, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_open-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
        record_count = write_stream(chain([first_chunk], chunks), stream, level)
    file_system.move(
        temp_path, f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def _read_files(
    schema: pa.Schema,
    chunk_bytes: int,
    salvage: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
        for chunks in _batch_chunks(_read_file(uri, chunk_bytes, salvage)):
            yield pa.record_batch(list(zip(*chunks)), schema)


def _read_file(uri: str, chunk_bytes: int, salvage: bool) -> Iterator[Chunk]:
    """Yield a file's chunks. Storage errors are never salvaged, so Spark retries the task."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_stream(path, None, _BATCH_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if uri.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            yield from read_stream(stream, chunk_bytes)
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not salvage:
                raise WarcError(f"{uri}: {error}") from error
            yield Chunk(None, 0, False, {}, b"", b"", damage=f"{uri}: {error}")


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.http_head) + len(chunk.data)
        if batch_bytes >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
