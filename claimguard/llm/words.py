"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands between texts, as a word of its own. No UTF-8 text holds this byte.
BREAK = b"\xff"
#: Bytes of text that are split at once; a longer text is split alone.
SIZE = 1 << 23


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about SIZE bytes in column `text` each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // SIZE, prepend=0)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def split(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.Array, int]:
    """The words of all texts in order, as places in a list of different words, and that list.

    `table` gives each byte its replacement: a space if it stands between words, BREAK
    if it also ends a phrase. Each BREAK, in a text or between two, counts as a word; the
    third result is its place in the list, -1 if there is none. A null text has no words.
    """
    whole = BREAK.join(t or b"" for t in texts.cast(pa.binary()).to_pylist()).translate(table)
    signs = np.frombuffer(whole, dtype=np.uint8)
    solid, breaks = signs != ord(" "), signs == BREAK[0]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | breaks[1:] | breaks[:-1]
    offsets = np.append(np.cumsum(solid, dtype=np.int32)[begins] - 1, solid.sum()).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(signs[solid])]).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary, pc.index(found.dictionary, BREAK).as_py()
