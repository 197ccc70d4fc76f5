"""Find consecutively repeated word sequences (periodic runs) and collapse each to a single occurrence.

Runs never span texts, so no shuffle is needed. Each task concatenates a batch of texts into one sequence of word IDs
and derives the runs from its maximal pairs (see ``maximal_pairs``).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get

from servewatch.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from servewatch.llm.maximal_pairs import find_runs

_RESULT_SCHEMA = "runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed_text string"


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add each text's ``runs``, its ``collapsed_text`` with repetitions removed, and the word count ``n_dropped``.

    Words are split on ASCII whitespace and compared exactly. A run has a ``start`` (zero-based word index), a smallest
    ``period``, and a ``length`` of at least two periods and ``min_length`` words. Runs are maximal, may overlap or
    nest, and are sorted by start and then period. A word is dropped if it falls in any run after that run's first
    period. The remaining words are joined with single spaces.

    Null or blank text has no runs and collapses to an empty string. Rows are processed independently.
    """

    def collapse_batch(texts: pa.Array) -> dict:
        words, offsets = split_words(texts)
        starts, lengths, periods = find_runs(
            _encode_words(words, offsets), min_length
        ).T
        text_ids = (
            np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
        )
        word_starts = starts - text_ids
        drop_starts, drop_ends = (
            np.bincount(word_starts + shift, minlength=len(words) + 1)
            for shift in (periods, lengths)
        )
        keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        collapsed_offsets = lengths_to_offsets(keep_mask)[offsets]
        runs = pa.record_batch(
            {
                "start": word_starts - offsets[text_ids],
                "length": lengths,
                "period": periods,
            }
        )
        return {
            "runs": to_list_array(
                runs.to_struct_array(),
                np.searchsorted(text_ids, np.arange(len(offsets))),
            ),
            "n_dropped": np.diff(offsets - collapsed_offsets),
            "collapsed_text": pc.binary_join(
                to_list_array(words.filter(keep_mask), collapsed_offsets), " "
            ),
        }

    return map_texts(docs, _RESULT_SCHEMA, lambda: collapse_batch)


def longest_run(runs: Column) -> Column:
    """Return the longest run in ``runs`` (the first, if tied), or null if there are none."""
    return get(
        runs, array_position(runs["length"], array_max(runs["length"])).cast("int") - 1
    )


def _encode_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode words as integer IDs, one per distinct (text, word) pair, with a unique sentinel after each text."""
    text_ids = np.arange(len(offsets) - 1)
    word_ids = (
        np.repeat(text_ids, np.diff(offsets)) << 32
        | words.dictionary_encode().indices.to_numpy()
    )
    return np.insert(word_ids, offsets[1:], -1 - text_ids)
