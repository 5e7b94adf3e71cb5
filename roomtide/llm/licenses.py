"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), without a shuffle.

A text is split into sentences. Those with a legal keyword are normalised and mapped to the
identifiers of known sentences. Ordered rules then rewrite that sequence, replacing each run of
identifiers that makes up a licence with ``=<licence>``.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm import license_rules as rules
from roomtide.llm.frames import select_texts
from roomtide.workspace import typed_literal

# A blank line, or terminal punctuation followed by whitespace, except in "v. 2.0".
_SENTENCE_END = r"(?<!\bv)[.!?]\s|\n[ \t\r]*\n"
# In a sequence every identifier has a space on both sides, and a full stop ends each sentence.
_REST_OF_SENTENCE = r"[^.]*"
# Deduplicate repeated licence names, as in "General Public License 2 (GPLv2) or later".
_DEDUP_REWRITES = [
    (r"(?<= )((?:[^ .]+ ){1,4}?)\1++", "$1"),
    (r"(?<= )(\S+ )(v\d\S* )\1(?=later )", "$1$2"),
]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, licenses, category, sentences)`` per row, including duplicate or null ids.

    ``licenses`` lists distinct SPDX identifiers in order of appearance. ``category`` is that of the
    strictest licence. ``sentences`` holds the identifiers of each known sentence, as evidence. Null
    or empty texts, and texts without a licence notice, get empty lists and the category ``none``.
    Licences that are negated or only mentioned are ignored.
    """
    tagged = select_texts(documents).select(
        "doc_id",
        F.explode(F.transform(F.array(F.lower("text")), _tag_sentences)).alias(
            "sentences"
        ),
    )
    matched = F.when(F.size("sentences") > 0, _match_rules(F.col("sentences")))
    with_licenses = tagged.withColumn("licenses", matched.otherwise(F.array()))
    category = _strictest_category(F.col("licenses")).alias("category")
    return with_licenses.select("doc_id", "licenses", category, "sentences")


def _has_keyword(text: Column) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in rules.KEYWORDS))


def _tag_sentences(text: Column) -> Column:
    """Return one string of identifiers for each known sentence in a lowercased text."""
    legal_sentences = F.filter(F.split(text, _SENTENCE_END), _has_keyword)
    identifiers = F.transform(
        F.transform(legal_sentences, _normalise), _extract_identifiers
    )
    return F.when(_has_keyword(text), F.array_remove(identifiers, "")).otherwise(
        F.array()
    )


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in rules.NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _extract_identifiers(sentence: Column) -> Column:
    """Extract a normalised sentence's identifiers: its clauses, then the licences it grants."""
    grant_pattern = rf"\b(?:{rules.SENTENCE_PATTERNS['grant']}|{rules.SENTENCE_PATTERNS['offer']})\b.*"
    grants = F.regexp_extract_all(sentence, F.lit(grant_pattern), 0)
    names = F.flatten(
        F.transform(
            grants, lambda grant: _match_patterns_in_order(grant, rules.NAME_PATTERNS)
        )
    )
    return F.array_join(
        F.concat(_match_patterns_in_order(sentence, rules.SENTENCE_PATTERNS), names),
        " ",
    )


def _match_patterns_in_order(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return an identifier for every pattern match in a normalised text, in order of appearance.

    Wherever any pattern starts, a tag ``<identifier:match>`` is inserted for every pattern, and the
    tags with a non-empty match are extracted. Lookaheads consume no input, so matches may overlap.
    """
    identifiers = sorted(patterns)
    any_pattern = rf"\b(?=(?:{'|'.join(patterns.values())})\b)"
    capture_groups = "".join(
        rf"(?=({patterns[identifier]})\b|)" for identifier in identifiers
    )
    tags = "".join(
        f"<{identifier}:${n}>" for n, identifier in enumerate(identifiers, 1)
    )
    return F.regexp_extract_all(
        F.regexp_replace(text, any_pattern + capture_groups, tags),
        F.lit("<([^:]+):[^>]"),
    )


def _build_rewrite_rules() -> list[tuple[str, str]]:
    """Build the ordered ``(pattern, replacement)`` rules for a sequence of identifiers."""
    denial_rules = [(rf"(?<= )denial {_REST_OF_SENTENCE}", "")]
    text_rules = [
        (
            "(?<= )" + r" (?:\. )?".join(rule.identifiers.split()) + " ",
            f"={rule.license} ",
        )
        for rule in rules.TEXT_RULES
    ]
    name_rules = [
        (f"(?<= ){rule.identifiers} ", f"={rule.license} ") for rule in rules.NAME_RULES
    ]
    fallback_rules = [
        (rf"^(?=[^=]*+$).* {rule.identifiers} .*", f" ={rule.license} ")
        for rule in rules.FALLBACK_RULES
    ]
    return denial_rules + _DEDUP_REWRITES + text_rules + name_rules + fallback_rules


def _match_rules(sentences: Column) -> Column:
    sequence = F.concat(F.lit(" "), F.array_join(sentences, " . "), F.lit(" . "))
    rewritten = F.aggregate(
        typed_literal(_build_rewrite_rules(), "array<array<string>>"),
        sequence,
        lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1]),
    )
    by_sentence = F.transform(F.split(rewritten, r" \. "), _extract_licenses)
    return F.array_distinct(F.flatten(F.transform(by_sentence, _keep_most_specific)))


def _extract_licenses(sentence: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(sentence, F.lit(r"=(\S+)")))


def _keep_most_specific(licenses: Column) -> Column:
    """Drop an unversioned licence if the same sentence also names it with a version."""
    redundant = F.transform(
        F.filter(licenses, lambda name: name.rlike(r"-\d")),
        lambda name: F.regexp_replace(
            name, r"^(.+?)-\d.*", "LicenseRef-$1-Unversioned"
        ),
    )
    return F.array_except(licenses, redundant)


def _strictest_category(licenses: Column) -> Column:
    all_rules = (*rules.TEXT_RULES, *rules.NAME_RULES, *rules.FALLBACK_RULES)
    strictness = {
        rule.license: rules.CATEGORIES.index(rule.category) for rule in all_rules
    }
    strictness_map = typed_literal(strictness, "map<string,int>")
    max_strictness = F.array_max(
        F.transform(licenses, lambda name: strictness_map[name])
    )
    return F.coalesce(
        F.get(typed_literal(rules.CATEGORIES, "array<string>"), max_strictness),
        F.lit("none"),
    )
