"""Small helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], size: int, by: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose `by` values come to about `size` bytes; none is empty.

    One value over that size makes a run of its own, so memory follows the longest text only.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(by))
        start = total = 0
        for i, n in enumerate(pc.binary_length(column).to_pylist()):
            if total and total + (n or 0) > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)
