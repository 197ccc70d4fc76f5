"""Rule-based license detection using only DataFrame functions, with no shuffle.

Each text is split into sentences. Those containing legal keywords are normalised and mapped to known sentence IDs, and
the ID sequence is matched against an ordered list of rules. The method follows German, Manabe and Inoue, "A
Sentence-Matching Method for Automatic License Identification of Source Code Files" (2010).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from servewatch.llm.columns import bind, text_or_empty, with_struct_fields
from servewatch.llm.license_rules import (
    CATEGORIES,
    FALLBACK_RULE,
    GAP,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Terminal punctuation before whitespace (except in "v." for "version"), or a blank or comment-marker-only line.
_SENTENCE_END = r"""[.!?](?<!\b[vV]\.)["')]?(?=\s|$)|\n[ \t\r*#/;%-]*+\n"""

# Regex replacements, applied in order to the lowercased sentence.
_NORMALISATION = (
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"(\bversion|\bv|(?<=gpl)v) *(?=\d)", " "),
    (r" +", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Sequence[Mapping[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Add the detected ``licenses``, the most restrictive ``license_category``, and the supporting ``sentence_ids``.

    Licenses are deduplicated and listed in order of appearance. ``sentence_ids`` covers every sentence with a legal
    keyword. Unrecognized sentences get the ID ``unknown`` and are ignored during rule matching. If several rules match
    a sentence, the earlier rule takes precedence. A sentence that negates a license has its own ID, which no rule
    treats as a grant. The category is ``unrecognized`` if there are known sentences but no rule matches, and ``none``
    if there are no known sentences, as for null or empty text. Rows are processed independently, so duplicate rows get
    the same result.
    """
    legal_pattern = "(?i)" + "|".join(stem.replace(" ", r"\W+") for stem in stems)

    def has_legal_keyword(lower_text: Column) -> Column:
        """Prefilter with a substring search, which is much faster than the regex and excludes most texts."""
        return exists(
            lit([max(stem.split(), key=len) for stem in stems]),
            lambda word: lower_text.contains(word),
        )

    def match_sentence(sentence: Column) -> Column:
        family_matches = (
            coalesce(
                *(
                    when(sentence.rlike(pattern), sentence_id)
                    for sentence_id, pattern in family.items()
                )
            )
            for family in sentence_patterns
        )
        known_ids = array_compact(array(*family_matches))
        return bind(
            known_ids,
            lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(UNKNOWN))),
        )

    candidates = F.filter(
        split(text_or_empty(), _SENTENCE_END),
        lambda sentence: sentence.rlike(legal_pattern),
    )
    candidate_ids = flatten(
        transform(transform(candidates, _normalise), match_sentence)
    )
    sentence_ids = when(
        bind(lower(text_or_empty()), has_legal_keyword), candidate_ids
    ).otherwise(array())
    return with_struct_fields(
        docs, bind(sentence_ids, lambda ids: _classify_licenses(ids, rules))
    )


def _normalise(sentence: Column) -> Column:
    sentence = lower(sentence)
    for pattern, replacement in _NORMALISATION:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _classify_licenses(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    known_ids = array_remove(sentence_ids, UNKNOWN)
    ranks = {
        rule.license: CATEGORIES.index(rule.category)
        for rule in (*rules, FALLBACK_RULE)
        if rule.license
    }
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))

    def build_result(names: Column) -> Column:
        strictest = get(
            lit(list(CATEGORIES)),
            array_max(transform(names, lambda name: rank_map[name])),
        )
        category = coalesce(
            strictest, when(size(known_ids) > 0, "unrecognized").otherwise("none")
        )
        return struct(
            names.alias("licenses"),
            category.alias("license_category"),
            sentence_ids.alias("sentence_ids"),
        )

    def apply_fallback(names: Column) -> Column:
        return when(size(names) > 0, names).otherwise(
            _match_rules(known_ids, [FALLBACK_RULE])
        )

    return bind(
        when(
            size(known_ids) > 0, bind(_match_rules(known_ids, rules), apply_fallback)
        ).otherwise(array()),
        build_result,
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Find licenses by serialising the IDs as ``<a><b>`` and replacing each rule's matches with ``[license]``."""
    rewrites = [
        [f"<{rule.sentences[0]}>", _build_rule_pattern(rule), f"[{rule.license or ''}]"]
        for rule in rules
    ]

    def apply_rule(acc: Column, rule: Column) -> Column:
        return when(
            acc.contains(rule[0]), regexp_replace(acc, rule[1], rule[2])
        ).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rewritten = aggregate(lit(rewrites), sequence, apply_rule)
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[([^\[\]]+)\]")))


def _build_rule_pattern(rule: LicenseRule) -> str:
    """Build a rule's regex. Gaps stop at the rule's first tag, so no span is rescanned from multiple starts."""
    tags = [re.escape(f"<{sentence}>") for sentence in rule.sentences]
    return "".join(
        f"(?:(?!{tags[0]}|{tags[i + 1]})<[^>]*+>)*+" if sentence == GAP else tags[i]
        for i, sentence in enumerate(rule.sentences)
    )
