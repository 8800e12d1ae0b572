"""Helpers for building small test inputs. All accounts, customers and transactions are synthetic."""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerwatch import schemas
from tellerwatch.streaming.runs import Sink

START_TIME = datetime(2025, 3, 3, 10)


def create_spark_session() -> SparkSession:
    """Create a local SparkSession that retries a failed task once.

    The session time zone is deliberately not UTC, since results must not depend on that setting.
    """
    spark = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `START_TIME`, which is on a window boundary."""
    return START_TIME + timedelta(seconds=seconds)


def transaction(seconds: float = 0, **changes: object) -> dict:
    """Build a normal withdrawal record, overriding fields with ``changes``."""
    return {
        "transaction_id": f"T{seconds}",
        "account_id": "A",
        "customer_id": "C",
        "transaction_type": "WITHDRAWAL",
        "amount": 100.0,
        "txn_time": timestamp_at(seconds).isoformat(),
        "city": "Alder",
        "pin_status": "SUCCESS",
        "arrived_at": timestamp_at(seconds + 1),
    } | changes


def serialize_transaction(record: Mapping) -> bytes:
    """Serialize a transaction to the producer's JSON wire format."""
    fields = {name: record[column] for column, name in schemas.WIRE_FIELDS.items()}
    return json.dumps(fields).encode()


def make_message(
    payload: Mapping | bytes | None, offset: int, partition: int = 0
) -> dict:
    """Build a topic message from a transaction or raw bytes."""
    is_record = isinstance(payload, Mapping)
    account_id = payload["account_id"] if is_record else None
    return {
        "msg_key": None if account_id is None else account_id.encode(),
        "msg_value": serialize_transaction(payload) if is_record else payload,
        "partition_no": partition,
        "msg_offset": offset,
        "broker_time": payload["arrived_at"] if is_record else START_TIME,
    }


def create_arrow_table(rows: Sequence[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, rows: Sequence[Mapping], schema: str) -> DataFrame:
    """Create a DataFrame, treating naive datetimes as UTC."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables that are not provided are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class FileBackedTopic:
    """Fake topic that appends one file per send. Other tables are symlinked from ``base_dir``."""

    def __init__(self, data_dir: Path, base_dir: str) -> None:
        self.data_dir = str(data_dir)
        self.path = data_dir / "topic_messages.parquet"
        self.path.mkdir(parents=True)
        self._sent = 0
        for name in schemas.TABLE_SCHEMAS.keys() - {"topic_messages"}:
            (data_dir / f"{name}.parquet").symlink_to(Path(base_dir, f"{name}.parquet"))

    def send(self, records: Sequence[Mapping]) -> None:
        indexed_records = enumerate(records, self._sent)
        rows = [
            make_message(record, offset, offset % 3)
            for offset, record in indexed_records
        ]
        staging_path = self.path / "_incoming"
        pq.write_table(create_arrow_table(rows, schemas.MESSAGE_SCHEMA), staging_path)
        staging_path.rename(self.path / f"{self._sent}.parquet")
        self._sent += len(rows)


def wait_until(condition: Callable[[], bool], seconds: float = 90) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


@contextmanager
def crash_after_storing() -> Iterator[None]:
    """Fail a streaming query after the sink writes a batch, but before Spark commits it."""
    original_handle = Sink.handle

    def write_then_fail(sink: Sink, batch_df: DataFrame, batch_id: int) -> None:
        original_handle(sink, batch_df, batch_id)
        if sink.name not in ("feed", "inbox"):
            raise OSError("staged crash")

    with mock.patch.object(Sink, "handle", write_then_fail):
        with pytest.raises(StreamingQueryException, match="staged crash"):
            yield
