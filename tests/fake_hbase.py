"""Fake HBase connection that logs puts to files in the directory passed as the host."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


class FileConnection:
    def __init__(self, log_dir: str) -> None:
        self._log = Path(log_dir, f"{uuid.uuid4().hex}.puts").open(
            "w", encoding="utf-8"
        )

    def table(self, name: str) -> "FileConnection":
        return self

    @contextmanager
    def batch(self, batch_size: int) -> Iterator["FileConnection"]:
        yield self

    def put(self, row_key: bytes, values: dict[bytes, bytes]) -> None:
        for column, value in values.items():
            print(
                json.dumps([row_key.decode(), column.decode(), value.decode()]),
                file=self._log,
            )

    def close(self) -> None:
        self._log.close()


def read_distinct_puts(log_dir: Path) -> set[tuple[str, str, str]]:
    """Return the distinct (row key, column, value) tuples from the put logs."""
    logs = (path.read_text("utf-8") for path in log_dir.glob("*.puts"))
    return {tuple(json.loads(line)) for log in logs for line in log.splitlines()}
