"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches and without a shuffle."""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from servewatch.llm.batches import (
    PieceCache,
    TextWorker,
    to_list_array,
    byte_view,
    split_texts,
    from_bytes,
    map_texts,
    lengths_to_offsets,
    iter_slices,
)

# Limit the input per call because ``tokenizers`` holds on the order of a hundred bytes per token.
_BYTES_PER_CALL = 2**14

# In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
_WHITE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]

_NO_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a visible character: itself if printable, otherwise the next unused code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return {
        byte: chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(256)
    }


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is its merge rank. It has no special tokens.

    Pre-tokenization uses the standard byte-level pattern: English contractions; runs of letters, digits or other
    symbols with an optional leading space; and whitespace.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must have a token for every single byte")
        byte_encoder = bytes_to_unicode()

        def to_unicode(token: bytes) -> str:
            return token.decode("latin-1").translate(byte_encoder)

        last_merges = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (to_unicode(pair[0]), to_unicode(pair[1]))
            for pair in last_merges
            if len(pair) == 2
        ]
        vocabulary = {to_unicode(token): rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        # Invert the byte encoder to build an id-to-bytes lookup table. The last entry is the fallback for unknown ids.
        byte_decoder = {
            ord(character): byte for byte, character in byte_encoder.items()
        }
        token_strings = map(self.tokenizer.id_to_token, range(max(ranks.values()) + 2))
        self.token_bytes = pa.array(
            [
                token.translate(byte_decoder).encode("latin-1") if token else _NO_TOKEN
                for token in token_strings
            ]
        )
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line. Only the driver needs access to the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece of text to token ids with the underlying tokenizer."""
        offsets, ids = byte_view(pieces)[1], []
        for row_slice in iter_slices(offsets, _BYTES_PER_CALL):
            words = pieces[row_slice].to_numpy(zero_copy_only=False).tolist()
            ids += self.tokenizer.encode(words, is_pretokenized=True).ids
        ids = np.array(ids, np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_lengths[ids]), offsets)
        )

    def character_offsets(self, texts: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """Return each token's span in code points. A character split across tokens is included in all their spans."""
        data, text_offsets = byte_view(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(self.token_lengths[ids.flatten().to_numpy()])
        list_offsets = ids.offsets.to_numpy()
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(list_offsets))
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_starts
        ends = char_offsets[token_offsets[1:]] - text_starts
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return to_list_array(spans, list_offsets)

    def decode_bytes(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. Concatenating before UTF-8 decoding restores characters split across tokens."""
        unk_id = len(self.token_bytes) - 1
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        data, token_offsets = byte_view(
            self.token_bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
            )
        )
        return from_bytes(
            data,
            token_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())],
            pa.binary(),
        )


def encode_texts(
    docs: DataFrame, bpe: ByteBpe, with_offsets: bool = False, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each text; null or empty text yields an empty list. Tied merges apply leftmost first.

    ``with_offsets`` adds ``token_offsets``, each token's ``start`` and ``end`` in code points. ``round_trip`` adds
    ``decoded_bytes``, the ids decoded in the same pass. Rows are encoded independently, so duplicates get the same ids.
    """
    schema = "token_ids array<int>"
    schema += ", token_offsets array<struct<start: int, end: int>>" * with_offsets
    schema += ", decoded_bytes binary" * round_trip

    def create_worker() -> TextWorker:
        encode_cached = PieceCache(bpe.encode_pieces)

        def encode(texts: pa.Array) -> dict:
            pieces, piece_offsets = split_texts(texts, _find_safe_split_points)
            ids_per_piece = encode_cached(pieces)
            ids = to_list_array(
                ids_per_piece.values, ids_per_piece.offsets.to_numpy()[piece_offsets]
            )
            columns = {"token_ids": ids}
            if with_offsets:
                columns["token_offsets"] = bpe.character_offsets(texts, ids)
            if round_trip:
                columns["decoded_bytes"] = bpe.decode_bytes(ids)
            return columns

        return encode

    return map_texts(docs, schema, create_worker)


def decode_tokens(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` and add the ``decoded_bytes`` and ``decoded_text`` columns.

    A slice of a longer id sequence may start or end mid-character. The bytes keep the partial character so that
    consecutive slices can be concatenated, while the text shows U+FFFD. Null and unknown ids also decode to U+FFFD.
    A null list is treated as empty.
    """

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in iter_slices(ids.offsets.to_numpy().astype(np.int64)):
                yield bpe.decode_bytes(ids[row_slice])

    decoded = df.withColumn(
        "decoded_bytes", decode_batches(coalesce("token_ids", array()))
    )
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order until two parts remain or no merge applies, and return the parts.

    Merges within a token do not depend on the surrounding text, so only this pair can ever produce the token.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        merged_pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (ranks[pair], index)
            for index, pair in enumerate(merged_pairs)
            if pair in ranks
        ]
        if not candidates:
            break
        index = min(candidates)[1]
        parts[index : index + 2] = [merged_pairs[index]]
    return parts


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and line feeds that end a run of whitespace.

    The pre-tokenizer pattern always starts a match at these positions. Splitting there yields words, most of which
    are already cached.
    """
    whitespace_positions = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    next_bytes = data[whitespace_positions + 1]
    return whitespace_positions[
        (next_bytes > 0x20) & ~np.isin(next_bytes, _WHITE_SPACE_LEADS)
    ]
