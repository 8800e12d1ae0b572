"""The HBase alert store. Requires the ``happybase`` package on the executors."""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, Row

from tellerwatch.operators.cells import cell_name

DEFAULT_TABLE = "suspicious_transactions"
_CELLS_PER_REQUEST = 5_000


def _connect(host: str) -> Any:
    try:
        import happybase
    except ImportError as error:
        raise RuntimeError("writing to HBase needs the happybase package") from error
    return happybase.Connection(host)


@dataclass(frozen=True)
class HBaseStore:
    """An HBase table with the column families ``transaction`` and ``fraud``.

    Attributes:
        host: Hostname of the HBase Thrift gateway.
        connect: Connection factory. Override it for gateways that need a port or credentials.
    """

    host: str
    table: str = DEFAULT_TABLE
    connect: Callable[[str], Any] = _connect

    def put(self, cells: DataFrame) -> None:
        """Write each partition's cells in batched puts. A retried task overwrites its own cells."""
        cells.select("row_key", cell_name(), "cell_value").foreachPartition(self._send)

    def _send(self, cells: Iterator[Row]) -> None:
        with closing(self.connect(self.host)) as connection:
            with connection.table(self.table).batch(
                batch_size=_CELLS_PER_REQUEST
            ) as batch:
                for row_key, row_cells in groupby(cells, lambda cell: cell.row_key):
                    values = {
                        name.encode(): value.encode() for _, name, value in row_cells
                    }
                    batch.put(row_key.encode(), values)
