"""Brute-force reference implementations of the corpus reports."""

import base64
import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
import zstandard
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from servewatch.llm import license_rules
from servewatch.llm.quality_rules import DEFAULT_BANDS
from servewatch.llm.reports import BYTE_BPE_FILE, PIECE_FILE, tokenizer_file
from servewatch.llm.secrets import FORMAT_RULES

Rows = list[tuple[int | None, str | None]]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SECRETS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def secrets(text: str | None, whole_matches: bool = True) -> tuple:
    """Scan for secrets. Without ``whole_matches``, base rule spans cover only the secret, as for the other rules."""
    format_rules = [
        (rule.kind, f"(?a){rule.pattern}", rule.group, rule.min_length)
        for rule in FORMAT_RULES
    ]
    findings = sorted(
        (
            match.start(0 if whole_matches and rank < len(_SECRETS) else group),
            rank,
            kind,
            match.end(group),
        )
        for rank, (kind, pattern, group, min_length) in enumerate(
            _SECRETS + format_rules
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group] or "") >= min_length
    )
    counts = Counter(kind for _, _, kind, _ in findings)
    digest = sha256(
        ",".join(
            f"{kind}:{start}:{end}"
            for start, rank, kind, end in findings
            if rank < len(_SECRETS)
        )
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    return counts["assign"], counts["access"], counts["hex"], digest, spans


def sentence_ids(text: str | None) -> list[str]:
    identifiers = []
    for sentence in re.split(
        r"""(?a)[.!?](?<!\b[vV]\.)["')]?(?=\s|$)|\n[ \t\r*#/;%-]*\n""", text or ""
    ):
        if any(
            stem in re.sub(r"(?a)\W+", " ", sentence.lower())
            for stem in license_rules.LEGAL_STEMS
        ):
            normalized = re.sub(
                r"(?<=\d)\+", " or later", sentence.lower().replace("licenc", "licens")
            )
            normalized = " ".join(
                re.findall(r"(?:[^\W_]|(?<=\d)\.(?=\d))+", normalized)
            )
            normalized = " ".join(
                re.sub(r"(\bversion|\bv|(?<=gpl)v) *(?=\d)", " ", normalized).split()
            )
            matches = (
                [name for name in patterns if re.search(patterns[name], normalized)]
                for patterns in license_rules.SENTENCE_PATTERNS
            )
            identifiers += [names[0] for names in matches if names] or ["unknown"]
    return identifiers


def licenses(text: str | None) -> tuple:
    """Return the licenses, strictest category and sentence IDs. Rules apply in order, each replacing its matches."""

    def find_match_end(items: list, pos: int, pattern: tuple) -> int | None:
        for step, sentence in enumerate(pattern):
            if sentence == license_rules.GAP:
                while isinstance(items[pos], str) and items[pos] not in (
                    pattern[0],
                    pattern[step + 1],
                ):
                    pos += 1
            elif items[pos] == sentence:
                pos += 1
            else:
                return None
        return pos

    identifiers = sentence_ids(text)
    items = [name for name in identifiers if name != "unknown"] + [None]
    for rule in license_rules.RULES:
        for pos, _ in enumerate(items):
            if (end := find_match_end(items, pos, rule.sentences)) is not None:
                items[pos:end] = [rule]
    matched = [
        item
        for item in items
        if isinstance(item, license_rules.LicenseRule) and item.license
    ]
    matched = matched or [license_rules.FALLBACK_RULE] * (
        "all_rights_reserved" in identifiers
    )
    default_category = "unrecognized" if len(items) > 1 else "none"
    category = max(
        (rule.category for rule in matched),
        key=license_rules.CATEGORIES.index,
        default=default_category,
    )
    return (
        ",".join(dict.fromkeys(rule.license for rule in matched)),
        category,
        ",".join(identifiers),
    )


def evaluate_quality(text: str | None) -> tuple:
    """Return the quality counts, whether the text is kept, its compression ratio and the bytes in outlier chunks."""

    def compression_ratio(data: bytes) -> float:
        return len(zstandard.compress(data, 3)) / len(data)

    def is_outlier(data: bytes) -> bool:
        band = [band for band in DEFAULT_BANDS if band.min_bytes <= len(data)][-1]
        return not band.low <= compression_ratio(data) <= band.high

    counts = quality_counts(text)
    data = (text or "").encode()
    chunks = [data[start : start + 2048] for start in range(0, len(data), 2048)]
    outlier_bytes = sum(map(len, filter(is_outlier, chunks)))
    passes_filter = (
        not counts[-1]
        and not is_outlier(data)
        and 100 * outlier_bytes <= 30 * len(data)
    )
    return (
        *counts,
        passes_filter,
        compression_ratio(data) if data else None,
        outlier_bytes,
    )


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def near_duplicates(rows: Rows, width: int = 5, threshold_pct: int = 75) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(rows))]
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            sets[a] & sets[b]
        ) >= threshold_pct * len(sets[a] | sets[b]):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), root, len(group))
        for row, shingle_set, root, group in zip(rows, sets, min_ids, groups)
    ]


def remove_repeats(rows: Rows, window: int = 400) -> list[tuple]:
    """Remove duplicate substrings and return each row's ID, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    hashes = [
        [hash(text[start : start + window]) for start in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes):
        mask = bytearray(len(text))
        for start, value in enumerate(doc_hashes):
            if counts[value] > 1:
                mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
            )
        )
    return results


def count_shared_passages(rows: Rows, length: int = 51) -> list[tuple]:
    """Return each row's ID and the number of its distinct passages that also occur in another row."""
    docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    passage_sets = [
        {tuple(doc[start : start + length]) for start in range(len(doc) - length + 1)}
        for doc in docs
    ]
    doc_freqs = Counter(passage for passages in passage_sets for passage in passages)
    return [
        (doc_id, sum(doc_freqs[p] > 1 for p in passages))
        for (doc_id, _), passages in zip(rows, passage_sets)
    ]


def contamination(rows: Rows, items: Rows, width: int = 10) -> list[tuple]:
    """Return each row's ID, word count, contaminated word count and matched benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
            )
        )

    ngram_index, results = defaultdict(set), []
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - width + 1, bool(tokens))):
            ngram_index[tokens[start : start + width]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (start, start + length)
            for length in lengths
            for start in range(len(tokens) - length + 1)
        ]
        hits = [
            (start, end) for start, end in spans if tokens[start:end] in ngram_index
        ]
        ids = {
            item_id for start, end in hits for item_id in ngram_index[tokens[start:end]]
        } - {None}
        results.append(
            (
                doc_id,
                len(tokens),
                len({pos for hit in hits for pos in range(*hit)}),
                tuple(sorted(ids)),
            )
        )
    return results


def simhash(text: str | None, width: int = 3) -> int:
    tokens = words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[set[int]]:
    """Return each fingerprint's connected component as a set of indices."""
    groups = [{i} for i in range(len(fingerprints))]
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            groups[a] is not groups[b]
            and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
            <= max_distance
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    return groups


def simhash_groups(rows: Rows) -> list[tuple]:
    """Return each row's ID and hex fingerprint, with the minimum ID and size of its group."""
    fingerprints = [simhash(text) for _, text in rows]
    groups = hamming_components(fingerprints)
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    digests = [f"{fingerprint:016x}" for fingerprint in fingerprints]
    return [
        (row[0], digest, root, len(group))
        for row, digest, root, group in zip(rows, digests, min_ids, groups)
    ]


def search(
    rows: Rows, items: Rows, top: int = 10, k1: int = 8, b: int = 75
) -> list[tuple]:
    """Return the top BM25 results for each item as (item ID, rank, document ID, score)."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(
                r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                (text or "").translate(_ASCII_LOWER),
            )
        )

    docs = [(doc_id, tf) for doc_id, text in rows if (tf := count_terms(text))]
    total_terms = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def bm25_score(query_tf: Counter, tf: Counter) -> int:
        norm = 100 - b + b * tf.total() * len(docs) // total_terms
        shared_terms = query_tf.keys() & tf.keys()
        return sum(
            query_tf[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
            for t in shared_terms
        )

    results = []
    for item_id, query_tf in ((item_id, count_terms(text)) for item_id, text in items):
        scored = [
            (doc_id, score)
            for doc_id, tf in docs
            if (score := bm25_score(query_tf, tf))
        ]
        scored.sort(key=lambda result: (-result[1], result[0] is None, result[0] or 0))
        results += [
            (item_id, rank, *result) for rank, result in enumerate(scored[:top], 1)
        ]
    return results


def runs(tokens: list, min_length: int = 12) -> list[tuple]:
    """Return each run's (start, length, period), trying all distances between equal n-grams of half ``min_length``."""
    token_ids = np.unique(tokens, return_inverse=True)[1]
    n = max(min_length // 2, 1)
    positions = defaultdict(list)
    for start in range(len(tokens) - n + 1):
        positions[tuple(tokens[start : start + n])].append(start)
    min_periods = {}
    for period in sorted(
        {b - a for starts in positions.values() for a, b in combinations(starts, 2)}
    ):
        for match in re.finditer(
            b"\x01+", (token_ids[period:] == token_ids[:-period]).tobytes()
        ):
            if len(match[0]) + period >= max(min_length, 2 * period):
                min_periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*run, period) for run, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(tokens: list[str], periodic_runs: list[tuple]) -> str:
    dropped = {
        pos
        for start, length, period in periodic_runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(tokens) if pos not in dropped)


def run_report(text: str | None) -> tuple:
    doc_runs = runs(words(text))
    start, length, period = max(doc_runs, key=lambda run: run[1], default=(None,) * 3)
    digests = sha256("".join("%d,%d,%d\n" % run for run in doc_runs)), sha256(
        collapse_runs(words(text), doc_runs)
    )
    return (
        len(doc_runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def rank_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def byte_bpe() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(tokenizer_file(BYTE_BPE_FILE)).read_bytes().splitlines()
    )
    return rank_encoder({base64.b64decode(token): int(rank) for token, rank in lines})


def unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Tokenizer:
    min_score = min(scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256 * byte_fallback)
    ]
    return Tokenizer(
        models.Unigram(
            [("<unk>", min_score), *byte_pieces, *scores.items()], 0, byte_fallback
        )
    )


@cache
def _piece_models() -> tuple[SentencePieceProcessor, Tokenizer]:
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECE_FILE))
    # Skip the 3 control pieces and 256 byte pieces at the start of the vocabulary.
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in range(259, model.get_piece_size())
    }
    return model, unigram_tokenizer(scores, byte_fallback=True)


def unigram_count(text: str | None) -> int:
    model, tokenizer = _piece_models()
    return len(tokenizer.encode(model.normalize(text or "")).ids)
