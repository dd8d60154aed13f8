"""Arrow batches of texts, handled in parts of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Characters of text handled at once.
TEXT_CHUNK = 4_000_000


def chunks(texts: pa.ChunkedArray | pa.Array, limit: int = TEXT_CHUNK) -> Iterator[tuple[int, list[str]]]:
    """Start row and texts (null: empty) of runs of rows of bounded length; one row at least."""
    at, part, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if part and size + len(text) > limit:
            yield at, part
            at, part, size = i, [], 0
        part.append(text)
        size += len(text)
    if part:
        yield at, part
