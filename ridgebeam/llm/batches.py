"""Apply NumPy and tokenizer functions to a text column in size-bounded slices."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20

# Unicode White_Space characters, for use in a regex character class. Python's \s matches four extra control codes.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_END = re.compile(f"[^{WHITE_SPACE}](?=[ \n])")


def map_texts(
    text: Column | str, batch_fn: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF, producing one ``return_type`` value per row.

    Spark batches by row count regardless of text length, so ``batch_fn`` receives slices of about
    ``SLICE_BYTES``. Each task has its own copy of ``batch_fn``, which may keep state between
    slices. Nulls are passed as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in make_balanced_slices(
                pc.binary_length(batch).to_numpy(), SLICE_BYTES
            ):
                yield batch_fn(batch[row_slice].to_pylist())

    return map_slices(coalesce(make_valid_utf8(text), lit("")))


def make_balanced_slices(sizes: Sequence[int], target_size: int) -> list[slice]:
    """Split items into contiguous slices, each with a total size of at most ``target_size`` plus one item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def split_at_word_ends(text: str, chunk_size: int) -> Iterator[str]:
    """Yield chunks of about ``chunk_size`` characters, splitting only between a word and a space or line feed."""
    start = 0
    while word_end := _WORD_END.search(text, start + chunk_size - 1):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def to_list_array(vectors: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy vectors of the same dtype to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, vectors)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(vectors)
    )
