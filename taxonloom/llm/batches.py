"""Vectorized text processing within a task, on size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from taxonloom.execution import register_pickle_by_value

SLICE_BYTES = 2 * 2**20

# Lookup tables indicating whether each UTF-8 byte value is part of a word.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
NON_PUNCTUATION_MASK = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)


def map_texts(
    func: Callable[..., pa.Array | list],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and ``extra_cols``, never splitting a text.

    Null texts are passed as empty strings, and invalid UTF-8 becomes replacement characters.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*(array[chunk] for array in arrays)), arrow_type)
            for chunk in iter_text_slices(arrays[0], slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    register_pickle_by_value()
    return F.arrow_udf(apply, spark_type)(to_valid_utf8(text), *extra_cols)


def to_valid_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ranges into two parallel arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, dictionary-encoded as ``ids`` into ``vocabulary``.

    The words of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``. ``starts`` and ``ends``
    are byte offsets into the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(
    texts: pa.Array, word_mask: bytes = NON_WHITESPACE_MASK
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of the bytes selected by ``word_mask``."""
    data, offsets = utf8_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_mask), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ).dictionary_encode()
    bounds = starts.searchsorted(offsets)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), bounds, starts, ends
    )


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment of values between consecutive ``bounds``. Empty segments yield zero."""
    non_empty = np.diff(bounds) > 0
    result = np.zeros(len(non_empty), values.dtype)
    result[non_empty] = ufunc.reduceat(values, bounds[:-1][non_empty])
    return result
