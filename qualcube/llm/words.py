"""Words of whole texts as NumPy arrays, for use inside ``mapInArrow`` functions.

A word is a maximal run of characters other than ASCII white space. Each distinct word of a slice
of texts is looked at once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a single longer text is handled alone.
SLICE_BYTES = 6 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(length, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each occurrence's index into them, and where each text's words start
    (one entry more than there are texts). A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    vocabulary, codes = encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    empty = pc.index(vocabulary, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty word
        real = codes != empty
        starts = np.concatenate([[0], np.cumsum(real, dtype=np.int64)])[starts]
        codes = codes[real]
    return vocabulary, codes, starts


def word_list(words: pa.Array) -> list[str]:
    """``words`` as Python strings. They hold no space, so cutting one long string does it, much faster than one by one."""
    if not len(words):
        return []
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().split(" ")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
