"""Detect license statements with ordered signature rules, using only built-in Spark functions.

A single pass over each text extracts its keywords, and only rules with a matching keyword evaluate their regular
expressions, so most texts skip them all. Texts are never shuffled: one shuffle of the match positions is enough to
resolve overlaps, so that "GNU Lesser General Public License v3" is not also detected as version 3 of the GPL.
"""

import json
from collections.abc import Sequence
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    from_json,
    get,
    inline_outer,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallyward.llm.columns import identity_columns, bind_once, text_or_empty

# Confidence score for each rule kind, listed in ascending order of priority.
CONFIDENCE = {
    "base": 0.5,
    "mention": 0.6,
    "name": 0.85,
    "wording": 0.95,
    "identifier": 1.0,
    "denial": 0.0,
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_VERSION = "(?:version |ver |v ?)?"
_RULES_TYPE = "array<struct<rule:int,label:string,priority:int,keywords:array<string>,pattern:string>>"
_DOCUMENT_KEY = ["doc_id", "version"]


class LicenseRule(NamedTuple):
    """A signature rule in the ``license_rules.txt`` format. Unlabeled rules only suppress overlapping matches."""

    kind: str
    label: str | None
    keywords: list[str]
    pattern: str


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    rules = []
    for line in (
        (files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.replace("<v>", _VERSION).split(maxsplit=2)
            rules.append(
                LicenseRule(
                    kind, None if label == "-" else label, keywords.split(","), pattern
                )
            )
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, their sorted ``labels`` and a ``score`` for each input row.

    Words are runs of letters, digits and non-ASCII characters. Each detection has a ``start`` and ``end`` (0-based word
    offsets, end exclusive), ``label`` and ``kind``. It is suppressed if it overlaps a higher-priority match or is
    contained in another of the same priority; for identical spans, the earlier rule wins. Base detections are never
    suppressed. The score is the highest confidence among the detections, or 0 if there are none.

    Null text is treated as empty and has no detections. Duplicate rows and null ``doc_id`` values are preserved, other
    columns are ignored, and empty input returns no rows. Texts are never truncated.
    """
    matches = _locate_matches(
        _split_at_matches(docs, load_default_rules() if rules is None else rules)
    )
    kind = get(lit(list(CONFIDENCE)), "priority")
    confidence = get(lit(list(CONFIDENCE.values())), "priority")
    is_detection = col("label").isNotNull() & ((kind == "base") | ~_is_suppressed())
    detection = struct("start", "end", "label", kind.alias("kind"))
    return (
        matches.withColumn("stands", is_detection)
        .groupBy(*_DOCUMENT_KEY, "n_words", "copies")
        .agg(
            sort_array(collect_list(when(col("stands"), detection))).alias(
                "detections"
            ),
            F.max(when(col("stands"), confidence).otherwise(0.0)).alias("score"),
        )
        .withColumn("labels", sort_array(array_distinct("detections.label")))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_words", "detections", "labels", "score")
    )


def _split_at_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Compute ``cuts`` for each distinct row: per matching rule, the word counts between and within its matches."""
    rule_records = [
        {
            **rule._asdict(),
            "rule": rule_index,
            "priority": list(CONFIDENCE).index(rule.kind),
        }
        for rule_index, rule in enumerate(rules)
    ]
    all_rules = from_json(lit(json.dumps(rule_records)), _RULES_TYPE)
    keywords = array_distinct(flatten(all_rules["keywords"]))
    padded_text = concat(
        lit(" "), translate(text_or_empty(), ascii_uppercase, ascii_lowercase), lit(" ")
    )

    def split_by_rule(rule: Column) -> Column:
        whole_word_pattern = concat(lit("(?<= )(?:"), rule.pattern, lit(") "))
        parts = F.split(
            regexp_replace("stream", whole_word_pattern, lit("|$0|")), r"\|"
        )
        return struct(
            *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            transform(parts, _count_spaces).alias("sizes"),
        )

    def filter_rules(keyword_hits: Column) -> Column:
        return when(
            size(keyword_hits) > 0,
            F.filter(
                all_rules, lambda rule: arrays_overlap(rule.keywords, keyword_hits)
            ),
        )

    candidate_rules = bind_once(
        array_intersect(F.split("stream", " "), keywords), filter_rules
    )
    splits = F.filter(
        transform(candidate_rules, split_by_rule), lambda split: size(split.sizes) > 1
    )
    return (
        docs.select(
            "doc_id",
            *identity_columns(),
            regexp_replace(padded_text, _SEPARATORS, " ").alias("stream"),
        )
        .select(
            *_DOCUMENT_KEY,
            (_count_spaces(col("stream")) - 1).alias("n_words"),
            splits.alias("cuts"),
        )
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY, "n_words", "cuts")
        .agg(count("*").alias("copies"))
    )


def _locate_matches(scanned_docs: DataFrame) -> DataFrame:
    """Return one row per match with ``start`` and ``end``. Documents without matches get one row with a null rule."""
    doc_columns = [*_DOCUMENT_KEY, "n_words", "copies"]
    end_offset = (
        F.sum("size").over(Window.partitionBy(*_DOCUMENT_KEY, "rule").orderBy("part"))
        - 1
    )
    return (
        scanned_docs.select(*doc_columns, inline_outer("cuts"))
        .select(
            *doc_columns,
            "rule",
            "label",
            "priority",
            posexplode_outer("sizes").alias("part", "size"),
        )
        .withColumn("end", end_offset)
        .filter(col("part").isNull() | (col("part") % 2 == 1))
        .withColumn("start", col("end") - col("size"))
    )


def _is_suppressed() -> Column:
    """Flag suppressed matches with a forward and a backward sweep per document, avoiding pairwise comparisons."""
    start = col("start")
    end = col("end")
    priority = col("priority")
    sort_keys = [start, -end, col("rule")]
    preceding_rows = Window.partitionBy(*_DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_rows.orderBy(*sort_keys)
    backward_window = preceding_rows.orderBy(*(-key for key in sort_keys))
    suppressed_by_priority = [
        (F.max(when(priority == level, end)).over(forward_window) >= end)
        | (F.max(when(priority > level, end)).over(forward_window) > start)
        | (F.min(when(priority > level, start)).over(backward_window) < end)
        for level in range(len(CONFIDENCE))
    ]
    return coalesce(get(array(*suppressed_by_priority), priority), lit(False))


def _count_spaces(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit(" ")))).cast("bigint")
