"""Executor-side Arrow and NumPy helpers. Texts are processed in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from servewatch.llm.columns import text_or_empty, with_struct_fields

# Working memory is a few dozen times the size of the slice being processed.
SLICE_BYTES = 2 * 2**20

TextWorker = Callable[[pa.Array], Mapping[str, object]]


def map_texts(
    docs: DataFrame, schema: str, worker_factory: Callable[[], TextWorker]
) -> DataFrame:
    """Add the columns in ``schema`` by applying a worker to slices of texts. Each task creates one worker.

    Only the text column is sent from the JVM to Python. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf(f"struct<{schema}>")
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = worker_factory()
        for texts in batches:
            for row_slice in iter_slices(byte_view(texts)[1]):
                yield pa.record_batch(dict(worker(texts[row_slice]))).to_struct_array()

    return with_struct_fields(docs, process_batches(make_valid_utf8(text_or_empty())))


def iter_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose offsets span at most ``limit``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the ``key`` column."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        pending = [combined[last_key_start:]]
        yield combined[:last_key_start]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets into that view."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. This is the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_texts(
    texts: pa.Array, find_split_points: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the byte positions from ``find_split_points``. Return the pieces and per-text piece offsets."""
    data, offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_split_points(data)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the non-empty words and per-text word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class PieceCache:
    """Memoize an expensive function over distinct pieces of text.

    Only the first ``capacity`` bytes of distinct pieces are cached, since frequent pieces tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 4 * 2**20
    ):
        self._compute, self._capacity = compute, capacity
        self._pieces = pa.array([], pa.string())
        self._results = compute(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        cached_count = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[cached_count:])]
        )
        max_entries = (
            int(
                np.searchsorted(
                    byte_view(encoded.dictionary)[1], self._capacity, "right"
                )
            )
            - 1
        )
        self._pieces, self._results = (
            encoded.dictionary[:max_entries],
            results[:max_entries],
        )
        return results.take(encoded.indices[cached_count:])
