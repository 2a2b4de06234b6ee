"""Text columns read in small slices, so that a task holds few texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

SLICE_ROWS = 256
SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` and, but for single rows,
    ``size`` bytes."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if part.num_rows > 1 and part.nbytes > size:
                yield from slices([part], part.num_rows // 2, size)
            else:
                yield part


def words(text: str | None) -> list[bytes]:
    """Maximal runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return, as UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []
