"""Arrow UDFs that process text in size-bounded batches, and vectorized word splitting."""

import string
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starforge.llm.arrays import batch_slices, offsets

SLICE_BYTES = 1 << 20
WHITESPACE = string.whitespace.encode()


def text_udf(
    batch_fn: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a non-null binary column and any additional columns.

    ``batch_fn`` receives one list per column, for about 1 MB of text, and returns one value per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in batch_slices(
            pc.binary_length(columns[0]).to_numpy(), SLICE_BYTES
        ):
            values = batch_fn(*(column[row_slice].to_pylist() for column in columns))
            results.append(pa.array(list(values), arrow_type))
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not evaluate the UDF twice when filtering on its result.
    return F.arrow_udf(apply_in_batches, spark_type).asNondeterministic()


def make_translation_table(
    separators: bytes = WHITESPACE, lower_case: bool = False
) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


class Words(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds each word followed by one space, and word ``i`` begins at ``starts[i]``. Text
    ``t`` contains the words from ``bounds[t]`` up to ``bounds[t + 1]``. ``origins[i]`` is the byte
    offset of word ``i`` in its source text.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the words in each half-open range, joined by single spaces."""
        data = self.data
        byte_ranges = zip(
            self.starts[start_indices].tolist(), (self.starts[end_indices] - 1).tolist()
        )
        return [data[start:end] for start, end in byte_ranges]


def split_words(
    texts: Sequence[bytes], translation: bytes = make_translation_table()
) -> Words:
    buffer = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation), np.uint8
    )
    keep_mask = buffer != ord(" ")
    edges = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1
    word_starts, word_ends = edges[0::2], edges[1::2]
    keep_mask[word_ends] = True
    text_starts = offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(word_starts, text_starts)
    source_offsets = word_starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(
        buffer[keep_mask].tobytes(),
        offsets(word_ends - word_starts + 1),
        bounds,
        source_offsets,
    )
