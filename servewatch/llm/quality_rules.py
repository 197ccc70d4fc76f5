"""Heuristic quality filters based on text statistics and compression ratio.

The compression ratio of prose falls in a narrow band that depends on its length. Repetitive or templated text falls
below the band, and encoded or random data above it. Both the full text and its fixed-size chunks are checked, because
a text with a normal overall ratio can still contain either kind of content.
"""

import math
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from servewatch.llm.batches import TextWorker, map_texts

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class CompressionBand(NamedTuple):
    """The accepted compression ratio range (compressed / raw size) for texts from ``min_bytes`` up to the next band."""

    min_bytes: int
    low: float
    high: float


# Thresholds for zstandard level 3. The bands are wide because ratios vary by script: in UTF-8, Cyrillic and Indic prose
# compress far better than Latin, and Chinese worse. Very short texts have no upper limit, as frame overhead dominates.
DEFAULT_BANDS = (
    CompressionBand(0, 0.35, math.inf),
    CompressionBand(256, 0.30, 1.05),
    CompressionBand(512, 0.26, 0.92),
    CompressionBand(1024, 0.22, 0.80),
    CompressionBand(2048, 0.19, 0.72),
    CompressionBand(8192, 0.15, 0.66),
    CompressionBand(65536, 0.12, 0.62),
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the quality rules. A value equal to a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[CompressionBand, ...] = DEFAULT_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    # Maximum percentage of a text's bytes in chunks whose compression ratio is outside their band.
    max_odd_chunk_percent: int = 30

    def __post_init__(self):
        starts = [band.min_bytes for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)):
            raise ValueError("bands must begin at 0 bytes and ascend")

    def band(self, n_bytes: int) -> CompressionBand:
        """Return the compression band for a text or chunk of ``n_bytes`` bytes."""
        return self.bands[
            bisect_right(self.bands, n_bytes, key=lambda band: band.min_bytes) - 1
        ]


_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, compression_ratio double, odd_chunk_bytes long, reject_reason string"""


def apply_quality_rules(
    docs: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add text statistics, compression metrics and the pass/fail flag ``kept``, without a shuffle.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated n-gram). ``base_failed`` is true if these alone reject the text.

    ``reject_reason`` is the first failed check among ``too_short``, ``repeated_words``, ``repetitive``,
    ``incompressible`` and ``odd_chunks``. Null or empty text has zero counts and a null ratio, and is rejected as too
    short. Rows are processed independently, so duplicate rows get the same result.
    """

    def create_worker() -> TextWorker:
        compressor = zstandard.ZstdCompressor(level=limits.level)

        def evaluate_batch(texts: pa.Array) -> dict:
            rows = [
                _evaluate_text(text, limits, compressor)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
            return {name: [row[name] for row in rows] for name in rows[0]}

        return evaluate_batch

    return map_texts(docs, _SCHEMA, create_worker)


def _evaluate_text(
    text: bytes, limits: QualityLimits, compressor: zstandard.ZstdCompressor
) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _words_in_repeated_windows(words, limits.repeat_window)
    ratio, compression_reason = (
        _check_compression_ratio(text, limits, compressor) if text else (None, None)
    )
    chunks = (
        text[start : start + limits.chunk_bytes]
        for start in range(0, len(text), limits.chunk_bytes)
    )
    outlier_bytes = sum(
        len(chunk)
        for chunk in chunks
        if _check_compression_ratio(chunk, limits, compressor)[1]
    )

    base_reason = None
    if len(words) < limits.min_words:
        base_reason = "too_short"
    elif 100 * n_repeat_words > limits.max_repeat_percent * len(words):
        base_reason = "repeated_words"
    chunk_reason = (
        "odd_chunks"
        if 100 * outlier_bytes > limits.max_odd_chunk_percent * len(text)
        else None
    )
    reject_reason = base_reason or compression_reason or chunk_reason
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_reason is not None,
        "kept": reject_reason is None,
        "compression_ratio": ratio,
        "odd_chunk_bytes": outlier_bytes,
        "reject_reason": reject_reason,
    }


def _check_compression_ratio(
    data: bytes, limits: QualityLimits, compressor: zstandard.ZstdCompressor
) -> tuple[float, str | None]:
    """Return the compression ratio and a reject reason, which is None if the ratio is within its band."""
    ratio = len(compressor.compress(data)) / len(data)
    band = limits.band(len(data))
    return ratio, (
        "repetitive"
        if ratio < band.low
        else "incompressible" if ratio > band.high else None
    )


def _words_in_repeated_windows(words: list[bytes], window_size: int) -> int:
    windows = list(zip(*(words[shift:] for shift in range(window_size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    is_repeated = np.fromiter(
        (counts[window] > 1 for window in windows), np.int64, len(windows)
    )
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(window_size, np.int64)))
    )
