"""Licence detection rules: known sentence patterns and the sequences that identify each licence."""

from __future__ import annotations

from typing import NamedTuple

# Prefilter: a sentence is checked only if its lowercase form contains one of these keywords.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "warrant",
    "redistribut",
    "permission",
    "domain",
    "commons",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
    "offered",
    "terms",
    "governed",
    "misrepresented",
    "advertising",
    "liable",
)

# Regex replacements that normalise equivalent spellings, applied in order to a lowercase sentence.
NORMALISATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++", " "),
    (r"(?:\b|(?<=gpl))(?:version|ver|v) ?(?=\d)", " "),
    (r"(?<=gpl)(?=\d)| {2,}", " "),
)

_GRANT_PREFIX_PATTERN = (
    r"(?:(?:released|distributed|published|available|provided|offered) under"
    r"|(?:under|subject to) the terms of|governed by)"
)
_LICENSE_MENTION_PATTERN = r" (?:\S+ ){0,8}licenses?\b"

# Patterns for known sentences and clauses in normalised text, keyed by identifier. A "grant" refers
# explicitly to a licence; an "offer" is ambiguous unless a licence name follows.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:copyright )?\d{4}",
    "all-rights-reserved": r"all rights reserved",
    "denial": r"(?:not|never|no longer|isn t) (?:be |been )?"
    r"(?:licensed|released|distributed|available|in the public domain)",
    "grant": rf"licensed under|spdx license identifier|{_GRANT_PREFIX_PATTERN}(?={_LICENSE_MENTION_PATTERN})",
    "offer": rf"^license|{_GRANT_PREFIX_PATTERN}(?!{_LICENSE_MENTION_PATTERN})",
    "as-is": r"(?:provided|distributed) (?:\w+ ){0,9}as is",
    "no-warranty": r"without any warranty",
    "no-liability": r"in no event (?:shall|will) (?:\w+ ){1,12}liable",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice (?:\w+ ){0,4}shall be included",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software"
    r" for any purpose with or without fee is hereby granted",
    "isc-notice": r"copyright notice and this permission notice appear in all copies",
    "boost-permission": r"free of charge to any person or organization obtaining a copy",
    "bsd-permission": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features",
    "bsd-endorsement": r"used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-altered": r"altered source versions must be plainly marked",
    "unencumbered": r"this is free and unencumbered software",
    "public-domain": r"(?:released into|dedicated to|placed in|work is in) the public domain",
}

# Patterns for licence names and their qualifiers. These apply only after a grant or an offer.
NAME_PATTERNS = {
    "mit": r"mit (?:style )?licenses?|(?<=under |the |identifier |license |or )mit",
    "apache": r"apache",
    "agpl": r"affero general public license|agpl",
    "lgpl": r"(?:lesser|library) general public license|lgpl",
    "gpl": r"(?<!affero |lesser |library )general public license|gpl",
    "gfdl": r"free documentation license|gfdl",
    "mpl": r"mozilla public license|mpl",
    "epl": r"eclipse public license|epl",
    "bsd2": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "bsd3": r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "isc": r"isc",
    "boost": r"boost software license|bsl 1\.0",
    "unlicense": r"unlicense",
    "cc0": r"cc0|creative commons zero",
    "cc-by": r"cc by|creative commons attribution",
    "nc": r"nc|non ?commercial",
    "nd": r"nd|no ?deriv\w*",
    "sa": r"sa|share ?alike",
    "v1": r"(?<!\.)1(?:\.0)?(?!\.| clause)",
    "v1_1": r"1\.1",
    "v1_2": r"1\.2",
    "v1_3": r"1\.3",
    "v2": r"(?<!\.)2(?:\.0)?(?!\.| clause)",
    "v2_1": r"2\.1",
    "v2_5": r"2\.5",
    "v3": r"(?<!\.)3(?:\.0)?(?!\.| clause)",
    "v4": r"(?<!\.)4(?:\.0)?(?!\.| clause)",
    "later": r"any later version|or later",
}

# Licence categories, from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    license: str
    category: str
    identifiers: str
    """Space-separated pattern identifiers that must match in sequence."""


# Rules for full licence texts. Each rule consumes what it matches, so longer rules come first.
TEXT_RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-endorsement",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd-permission bsd-source bsd-binary"),
    Rule("MIT", "permissive", "mit-permission mit-notice"),
    Rule("MIT-0", "permissive", "mit-permission as-is"),
    Rule("ISC", "permissive", "isc-permission isc-notice"),
    Rule("0BSD", "permissive", "isc-permission as-is"),
    Rule("BSL-1.0", "permissive", "boost-permission"),
    Rule("Zlib", "permissive", "zlib-permission zlib-origin zlib-altered"),
    Rule("Unlicense", "public-domain", "unencumbered public-domain"),
    Rule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
)

# The published versions of the GNU licences, and the variants and versions of Creative Commons.
_GNU_VERSIONS = {
    "agpl": ("3.0",),
    "lgpl": ("2.0", "2.1", "3.0"),
    "gpl": ("1.0", "2.0", "3.0"),
    "gfdl": ("1.1", "1.2", "1.3"),
}
_CC_VARIANTS = {
    "cc-by nc nd": "restricted",
    "cc-by nc sa": "restricted",
    "cc-by nc": "restricted",
    "cc-by nd": "restricted",
    "cc-by sa": "copyleft",
    "cc-by": "permissive",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_FAMILIES = dict.fromkeys([*_GNU_VERSIONS, "mpl", "epl"], "copyleft") | _CC_VARIANTS


def _build_versioned_rule(
    names: str, version: str, category: str, suffix: str = "", qualifier: str = ""
) -> Rule:
    version_id = "v" + version.removesuffix(".0").replace(".", "_")
    license_id = f"{names.upper().replace(' ', '-')}-{version}{suffix}"
    return Rule(license_id, category, f"{names} {version_id} {qualifier}".strip())


# Rules for licences referenced by name in a grant. As above, longer rules come first.
NAME_RULES = (
    *(
        _build_versioned_rule(name, version, "copyleft", suffix, qualifier)
        for name, versions in _GNU_VERSIONS.items()
        for version in versions
        for suffix, qualifier in (("-or-later", "later"), ("-only", ""))
    ),
    *(
        _build_versioned_rule(names, version, category)
        for names, category in _CC_VARIANTS.items()
        for version in _CC_VERSIONS
    ),
    Rule("Apache-1.1", "permissive", "apache v1_1"),
    Rule("Apache-2.0", "permissive", "apache v2"),
    *(_build_versioned_rule("mpl", version, "copyleft") for version in ("1.1", "2.0")),
    *(_build_versioned_rule("epl", version, "copyleft") for version in ("1.0", "2.0")),
    *(
        Rule(
            f"LicenseRef-{names.upper().replace(' ', '-')}-Unversioned", category, names
        )
        for names, category in _FAMILIES.items()
    ),
    Rule("MIT", "permissive", "mit"),
    Rule("BSD-2-Clause", "permissive", "bsd2"),
    Rule("BSD-3-Clause", "permissive", "bsd3"),
    Rule("ISC", "permissive", "isc"),
    Rule("BSL-1.0", "permissive", "boost"),
    Rule("Unlicense", "public-domain", "unlicense"),
    Rule("CC0-1.0", "public-domain", "cc0"),
)

# Tried in order when no licence was detected. "All rights reserved" also appears in open licences.
FALLBACK_RULES = (
    Rule("LicenseRef-Unknown", "unknown", "bsd-permission"),
    Rule("LicenseRef-Unknown", "unknown", "mit-permission"),
    Rule("LicenseRef-Unknown", "unknown", "isc-permission"),
    Rule("LicenseRef-Unknown", "unknown", "zlib-permission"),
    Rule("LicenseRef-All-Rights-Reserved", "proprietary", "all-rights-reserved"),
    Rule("LicenseRef-Unknown", "unknown", "grant"),
)
