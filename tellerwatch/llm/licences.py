"""Detect licences by sentence matching (German, Manabe and Inoue 2010) using Spark built-ins.

Each text is split into sentences, which are normalised and mapped to the ids of known licence
sentences. Ordered rules are then matched against the sequence of ids. All transformations are
row-wise, so they need no shuffle and also work on streaming DataFrames.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.functions.evaluation import evaluate_once
from tellerwatch.llm.licence_rules import (
    LICENCE_KEYWORDS,
    FREEDOMS,
    NAMED_GRANT_PATTERN,
    CONJUNCTION_PATTERN,
    GRANT_PREFIX,
    RULES,
    SENTENCES,
    LicenceRule,
)

# A sentence ends at a blank line, a line-ending colon, or terminal punctuation before whitespace
# (except in "v. 2.0"). A single line break is treated as wrapping, except around a licence tag.
_LICENCE_TAG_PATTERN = r"(?:spdx-licen[sc]e-identifier|licen[sc]e):"
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|:[ \t\r]*\n|\n[ \t\r*#/]*\n"

# Placeholder for other sentences between two known ones. Rules cannot match across it.
_GAP_MARKER = "-"

# Allows for list numbers, a URL or a copyright line between the sentences of a licence.
_MAX_SKIPPED = 2


def scan_licences(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenceRule] = RULES,
    cues: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared in each row of ``doc_id`` and ``text``.

    Returns the sorted, distinct ``licences``, the strictest as ``licence`` with its ``freedom``
    category, and the matched ``sentence_ids``. Ties in strictness go to the name that sorts last.
    If a sentence offers a choice of licences, all of them are reported.

    A text that is null, empty or declares no licence yields no licences and nulls for the
    strictest. Long texts are not truncated. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    licence_names = F.transform("matched", lambda match: match["licence"])
    strictest = F.array_max("matched")
    return (
        documents.select(
            "doc_id",
            evaluate_once(F.lower(F.col("text").cast("string"))).alias("lowered"),
        )
        .select(
            "doc_id",
            evaluate_once(
                _match_known_sentences(F.col("lowered"), sentence_patterns, cues)
            ).alias("known"),
        )
        .withColumn("matched", evaluate_once(_match_rules(F.col("known"), rules)))
        .select(
            "doc_id",
            strictest["licence"].alias("licence"),
            F.get(F.lit(list(FREEDOMS)), strictest["strictness"]).alias("freedom"),
            F.array_sort(F.array_distinct(licence_names)).alias("licences"),
            F.col("known.id").alias("sentence_ids"),
        )
    )


def normalise(sentence: Column) -> Column:
    """Strip punctuation, comment markers and line breaks from a lower-case sentence."""
    without_stops = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    cleaned = F.trim(F.regexp_replace(without_stops, r"[^\p{L}\d.]+", " "))
    return F.replace(cleaned, F.lit("licence"), F.lit("license"))


def _match_known_sentences(
    lower_text: Column, sentence_patterns: Mapping[str, str], cues: Sequence[str]
) -> Column:
    """Return the ``id`` and position (``place``) of each known sentence in a lower-case text."""

    def has_keyword(text: Column) -> Column:
        return F.greatest(F.lit(False), *(text.contains(keyword) for keyword in cues))

    def get_sentence_id(normal: Column) -> Column:
        matches = {
            name: normal.rlike(rf"\b(?:{pattern})\b")
            for name, pattern in sentence_patterns.items()
        }
        return F.coalesce(
            *(F.when(is_match, name) for name, is_match in matches.items())
        )

    def match_sentence(sentence: Column, position: Column) -> Column:
        clauses = F.flatten(
            F.transform(F.array(normalise(sentence)), _split_grant_clauses)
        )
        sentence_ids = F.array_compact(F.transform(clauses, get_sentence_id))
        matches = F.transform(
            sentence_ids,
            lambda name: F.struct(name.alias("id"), position.alias("place")),
        )
        return F.when(has_keyword(sentence), matches)

    delimited_text = F.regexp_replace(
        lower_text, rf"(?m)^[^\p{{L}}\n]{{0,16}}{_LICENCE_TAG_PATTERN}.*", "\n\n$0\n\n"
    )
    sentences = F.split(
        F.when(has_keyword(lower_text), delimited_text).otherwise(""), _SENTENCE_END
    )
    return F.flatten(F.array_compact(F.transform(sentences, match_sentence)))


def _split_grant_clauses(normal: Column) -> Column:
    """Split a normalised multi-licence grant into one clause per licence; keep others whole."""
    delimited = F.regexp_replace(normal, CONJUNCTION_PATTERN, f"\n{GRANT_PREFIX}")
    return F.split(
        F.when(normal.rlike(NAMED_GRANT_PATTERN), delimited).otherwise(normal), "\n"
    )


def _match_rules(known_sentences: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the ``strictness`` and ``licence`` of each matching rule.

    Rules are applied in order, and each consumes the sentences it matches.
    """

    def encode_sentence(sentence: Column, index: Column) -> Column:
        num_skipped = sentence["place"] - F.get(known_sentences, index - 1)["place"] - 1
        prefix = F.when(num_skipped > _MAX_SKIPPED, f"{_GAP_MARKER}<").otherwise("<")
        return F.concat(prefix, sentence["id"], F.lit(">"))

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = F.struct(
            F.regexp_replace(state["left"], rule["pattern"], F.lit(_GAP_MARKER)).alias(
                "left"
            ),
            F.array_append(state["matched"], rule["result"]).alias("matched"),
        )
        is_match = state["left"].contains(rule["needs"]) & F.regexp_like(
            state["left"], rule["pattern"]
        )
        return F.when(is_match, next_state).otherwise(state)

    no_matches = F.array().cast("array<struct<strictness int, licence string>>")
    id_sequence = F.array_join(F.transform(known_sentences, encode_sentence), "")
    initial_state = F.struct(id_sequence.alias("left"), no_matches.alias("matched"))
    matches = F.aggregate(
        F.array(*map(_compile_rule, rules)), initial_state, apply_rule
    )["matched"]
    return F.when(F.size(known_sentences) > 0, matches).otherwise(no_matches)


def _compile_rule(rule: LicenceRule) -> Column:
    """Compile a rule to a regex over ``<id><id>``, with one required id as a prefilter."""
    terms = rule.sentences.split()
    pattern = "".join(
        f"(?:<{re.escape(term.rstrip('?'))}>){'?' if term.endswith('?') else ''}"
        for term in terms
    )
    required_id = next(term for term in terms if not term.endswith("?"))
    strictness = F.lit(FREEDOMS.index(rule.freedom)).alias("strictness")
    return F.struct(
        F.lit(f"<{required_id}>").alias("needs"),
        F.lit(pattern).alias("pattern"),
        F.struct(strictness, F.lit(rule.licence).alias("licence")).alias("result"),
    )
