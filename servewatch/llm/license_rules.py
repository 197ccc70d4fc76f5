"""License scanner rules: sentence patterns from public licenses and notices, and the sequences that identify a license.

Patterns are regular expressions over a normalized sentence: lowercase words and version numbers separated by single
spaces, with the spelling "license", and with "version" and "v" removed before a number.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Wildcard that matches any number of sentences in a rule, such as those between the anchors of a long license.
GAP = "..."


class LicenseRule(NamedTuple):
    """A rule that matches when ``sentences`` occur in order, with other recognized sentences allowed only at a ``GAP``.

    A rule without a license only consumes its sentences.
    """

    license: str | None
    category: str | None
    sentences: tuple[str, ...]


# Prefilter: every legally relevant sentence contains one of these stems; all others are skipped.
LEGAL_STEMS = (
    *(
        "licen",
        "copyright",
        "rights",
        "permission",
        "permitted",
        "distribut",
        "warrant",
        "liab",
        "public domain",
    ),
    *(
        "creative commons",
        "cc by",
        "cc0",
        "gpl",
        "endorse",
        "advertising",
        "misrepresent",
        "not evil",
    ),
)

# License clauses, identified by their distinctive phrases.
CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "mit_keep_notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "good_not_evil": "the software shall be used for good not evil",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose with or without fee"
    " is hereby granted provided that",
    "zero_bsd_grant": "permission to use copy modify and or distribute this software for any purpose with or without"
    " fee is hereby granted$",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "gnu_grant": "you may (copy and distribute|convey) verbatim copies of the (program|library) s",
    "gnu_no_liability": "in no event unless required by applicable law or agreed to in writing will any copyright",
    "gnu_advice": "it is safest to attach them to the start of each source file",
    "gnu_copy_enclosed": "you should have received a copy of the gnu",
    "lgpl3_supplement": "this version of the gnu lesser general public license incorporates the terms",
    "lgpl3_exception": "you may convey a covered work under sections 3 and 4 of this license without being bound",
    "gfdl_grant": "you may copy and distribute the document in any medium",
    "apache_definition": "license shall mean the terms and conditions for use reproduction and distribution as defined",
    "apache_copyright_grant": "hereby grants to you a perpetual worldwide .{0,60}irrevocable copyright license",
    "apache_patent_grant": "hereby grants to you a perpetual worldwide .{0,100}patent license",
    "mpl1_grant": "the initial developer hereby grants you a world wide royalty free non exclusive license",
    "mpl1_steward": "netscape communications corporation netscape may publish revised",
    "mpl2_secondary": "secondary license means either the gnu general public license",
    "mpl2_grant": "each contributor hereby grants you a world wide royalty free non exclusive license",
    "mpl2_steward": "mozilla foundation is the license steward",
    "cc_grant": "licensor hereby grants you a worldwide royalty free",
    "cc0_purpose": "the person associating cc0 with a work",
    "cc0_waiver": "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    "as_is": "(provided|distributed) .{0,60}as is",
    "no_liability": "in no event (shall|will) .{0,80}liable",
    "all_rights_reserved": "all rights reserved",
}

_UNDER = (
    "((licensed|released|distributed|available|published|provided|offered|modify it|redistribute it) under"
    "|bound by the terms and conditions of)"
)
_SUBJECT_TO = "(governed by|subject to( the terms of)?)"

# Matches one character of the current clause, unless a new clause starts there.
_SAME_CLAUSE = "(?:(?!\\b(?:but|instead|rather|except|unless|otherwise|only|however|it is|and is|and are)\\b).)"

# Matches a negated verb, up to the next verb with its own subject, or a negated subject and its verb.
_NEGATION = (
    f"\\b((not|never|cannot|\\w+n t|no longer)\\b((?!\\b(is|are|was|were)\\b){_SAME_CLAUSE}){{0,40}}"
    f"|(no part|none|nothing|neither|nor)\\b{_SAME_CLAUSE}{{0,40}})"
)

# Text that must precede a license name for the sentence to count as a grant rather than a mention.
_GRANTED = f"({_UNDER} .{{0,80}}|{_SUBJECT_TO} .{{0,20}}|^license |spdx license identifier .{{0,80}})\\b"

# Text that precedes the name in a sentence that denies the license.
_DENIED = (
    f"({_NEGATION}({_UNDER}|{_SUBJECT_TO}|under) {_SAME_CLAUSE}{{0,80}}"
    "|\\b(not|nor|rather than|instead of) (under )?(the |an? )?)\\b"
)

# A title contains only the license name, a version or date, and optionally a copyright line or URL.
_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
_TITLE_PREFIX = "^(the )?"
_TITLE_SUFFIX = f"( (public|license|mit|international|unported|universal|{_MONTHS}|[\\d.]+)){{0,8}}( (copyright|https?) .*)?$"

# Contexts in which an abbreviation that is also an ordinary word refers to a license.
_BARE_NAME = "((?<=identifier )|(?<=license )|(?<=under )|(?<=under the )|(?<=or ))"

_PUBLISHED_BY_FSF = "( as published by the free software foundation)?( either)?"
_OR_LATER = ".{0,60}(or later|any later)"
_GNU_LICENSES = {
    "AGPL": ("(gnu affero general public license|agpl)", "3", "copyleft"),
    "LGPL": (
        "(gnu (lesser|library) general public license|lgpl)",
        "3 2.1 2",
        "weak_copyleft",
    ),
    "GPL": ("(gnu general public license|gpl)", "3 2 1", "copyleft"),
}
_CREATIVE_COMMONS_TERMS = {
    "NC": "(nc|non ?commercial)",
    "ND": "(nd|no ?deriv\\w*)",
    "SA": "(sa|share ?alike)",
}


def _version_pattern(version: str) -> str:
    """Build a regex that matches a version number with an optional trailing ".0"."""
    return " " + version.removesuffix(".0").replace(".", "\\.") + "(\\.0)?(?![.\\d])"


def _gnu_name_patterns(family: str) -> list[tuple[str, str, str]]:
    name_pattern, versions, category = _GNU_LICENSES[family]
    versioned_patterns = [
        (
            f"{family}-{float(version)}-{scope}",
            category,
            name_pattern
            + _PUBLISHED_BY_FSF
            + _version_pattern(version)
            + scope_pattern,
        )
        for version in versions.split()
        for scope, scope_pattern in (("or-later", _OR_LATER), ("only", ""))
    ]
    return [*versioned_patterns, (family, category, name_pattern + "\\b")]


def _creative_commons_name_patterns() -> list[tuple[str, str, str]]:
    patterns = []
    for terms in (["NC", "ND"], ["NC", "SA"], ["NC"], ["ND"], ["SA"], []):
        pattern = " ".join(
            [
                "(cc by|creative commons attribution)",
                *map(_CREATIVE_COMMONS_TERMS.get, terms),
            ]
        )
        category = (
            "permissive"
            if not terms
            else "copyleft" if terms == ["SA"] else "restricted"
        )
        name = "-".join(["CC-BY", *terms])
        patterns += [
            (f"{name}-{version}", category, pattern + _version_pattern(version))
            for version in ("4.0", "3.0")
        ]
        patterns.append((name, category, pattern + "\\b"))
    return patterns


# Licenses that a single sentence can grant by name, as (SPDX name, category, pattern). The first match in each family
# takes precedence; an unversioned name covers notices that specify no version.
_NAMED_LICENSES = [
    [("MIT", "permissive", f"((mit|expat) (style )?license|{_BARE_NAME}mit\\b)")],
    [
        (
            "Apache-2.0",
            "permissive",
            "apache( software)?( license)?" + _version_pattern("2.0"),
        )
    ],
    [
        ("BSD-3-Clause", "permissive", "(bsd 3 clause|(3 clause|new|modified) bsd)"),
        ("BSD-2-Clause", "permissive", "(bsd 2 clause|(2 clause|simplified) bsd)"),
        ("BSD", "permissive", "bsd (style )?license"),
    ],
    [("ISC", "permissive", f"(isc license|{_BARE_NAME}isc\\b)")],
    [("BSL-1.0", "permissive", "(boost software license|bsl 1\\.0)")],
    [
        (
            f"MPL-{n}",
            "weak_copyleft",
            "(mozilla public license|mpl)" + _version_pattern(n),
        )
        for n in ("2.0", "1.1")
    ],
    [
        (
            f"EPL-{n}",
            "weak_copyleft",
            "(eclipse public license|epl)" + _version_pattern(n),
        )
        for n in ("2.0", "1.0")
    ],
    *map(_gnu_name_patterns, _GNU_LICENSES),
    [("GFDL", "copyleft", "(gnu free documentation license|gfdl)")],
    [("CC0-1.0", "public_domain", "(cc0|creative commons zero)\\b")],
    _creative_commons_name_patterns(),
]


def _grant_and_denial_patterns(family: list[tuple[str, str, str]]) -> dict[str, str]:
    """Build denial and grant patterns for a family. Denials come first because they also contain the grant wording."""
    patterns = {}
    for name, _, pattern in family:
        patterns[f"denies_{name}"] = f"^(?=.*{pattern}).*?{_DENIED}{pattern}"
        patterns[f"names_{name}"] = (
            f"^(?=.*{pattern})(.*?{_GRANTED}{pattern}|{_TITLE_PREFIX}{pattern}{_TITLE_SUFFIX})"
        )
    return patterns


def _full_text_rule(name: str | None, *anchors: str) -> LicenseRule:
    """Build a rule that identifies a long license text by its anchor sentences.

    The rule consumes everything between the anchors, including references to other licenses.
    """
    category = next(
        (
            category
            for family in _NAMED_LICENSES
            for spdx_name, category, _ in family
            if spdx_name == name
        ),
        None,
    )
    return LicenseRule(
        name, category, tuple(part for anchor in anchors for part in (GAP, anchor))[1:]
    )


# Sentence identifiers and their patterns, grouped by family. A sentence gets at most one identifier per family.
SENTENCE_PATTERNS = [
    *({identifier: pattern} for identifier, pattern in CLAUSES.items()),
    *map(_grant_and_denial_patterns, _NAMED_LICENSES),
]

_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
_GNU_TEXTS = (
    "AGPL-3.0-only",
    "GPL-3.0-only",
    "GPL-2.0-only",
    "GPL-1.0-only",
    "LGPL-2.1-only",
    "LGPL-2.0-only",
)

# Order matters: rules consume the sentences they match, so a license must precede any that it extends or references.
RULES = [
    *(
        _full_text_rule(
            name, f"names_{name}", "gnu_verbatim", "gnu_grant", "gnu_no_liability"
        )
        for name in _GNU_TEXTS
    ),
    # The appendix of the GNU licenses contains a sample notice, which is not a grant.
    _full_text_rule(None, "gnu_advice", "gnu_copy_enclosed"),
    _full_text_rule(
        "LGPL-3.0-only", "gnu_verbatim", "lgpl3_supplement", "lgpl3_exception"
    ),
    _full_text_rule("GFDL", "gnu_verbatim", "gfdl_grant"),
    _full_text_rule(
        "Apache-2.0",
        "apache_definition",
        "apache_copyright_grant",
        "apache_patent_grant",
    ),
    _full_text_rule("MPL-1.1", "mpl1_grant", "mpl1_steward"),
    _full_text_rule("MPL-2.0", "mpl2_secondary", "mpl2_grant", "mpl2_steward"),
    _full_text_rule("CC0-1.0", "cc0_purpose", "cc0_waiver"),
    *(
        _full_text_rule(name, f"names_{name}", "cc_grant")
        for name, _, _ in _creative_commons_name_patterns()
    ),
    LicenseRule(
        "JSON", "restricted", ("mit_grant", "mit_keep_notice", "good_not_evil")
    ),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_keep_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_no_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_no_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("ISC", "permissive", ("isc_grant",)),
    LicenseRule("0BSD", "permissive", ("zero_bsd_grant",)),
    LicenseRule("BSL-1.0", "permissive", ("boost_grant",)),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin", "zlib_altered")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant",)),
    *(
        LicenseRule(name, category, (f"names_{name}",))
        for family in _NAMED_LICENSES
        for name, category, _ in family
    ),
]

# Many licenses begin with "all rights reserved", so this rule applies only when no other rule matches the text.
FALLBACK_RULE = LicenseRule(
    "All-Rights-Reserved", "proprietary", ("all_rights_reserved",)
)
