"""Quality rules with thresholds learned per language and source, using only built-in Spark functions.

A fixed threshold tuned for English news rejects German compounds or a table-heavy source. Instead, each signal is
summarised by a mergeable KLL quantile sketch per language and source, and a document is rejected if it falls far
outside its group's interquartile range (IQR). Unlike a percentile cutoff, this keeps a group with no outliers intact.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tallyward.llm.columns import (
    IDENTITY_COLUMNS,
    broadcast_if_small,
    identity_columns,
    bind_once,
    packed,
    text_or_empty,
)
from tallyward.plans.lineage import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SKETCH_SIZE = 2048


class Signal(NamedTuple):
    """A ratio of two count columns, ``part / whole``. ``least_spread`` is the minimum IQR used for its thresholds."""

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.12),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.12),
}


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, identity columns, ``group`` (language and source) and text counts."""
    parsed = docs.select(
        "doc_id",
        *identity_columns(),
        _group_key(),
        text_or_empty().alias("text"),
        regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit("[A-Z]")),
    }
    return parsed.select(
        "doc_id",
        *IDENTITY_COLUMNS,
        "group",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )


def sketch_groups(counts: DataFrame) -> DataFrame:
    """Aggregate all documents in each ``group`` into ``n_docs`` and one quantile sketch per signal."""
    sketches = [
        kll_sketch_agg_double(_signal_value(signal), _SKETCH_SIZE).alias(name)
        for name, signal in SIGNALS.items()
    ]
    return counts.groupBy("group").agg(count("*").alias("n_docs"), *sketches)


def learn_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 4.0, min_docs: int = 100
) -> DataFrame:
    """Return one row per ``group`` with each signal's ``low`` and ``high`` bounds and the ``scope`` they come from.

    Bounds are ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_docs`` documents falls back
    to the merged sketches of its language, then of the corpus. ``sketches`` may contain several rows per group, so
    sketches from earlier loads can be included without rescanning their texts.
    """
    null_str = lit(None).cast("string")
    scopes = {
        "source": ("group.lang", "group.source"),
        "language": ("group.lang", null_str),
        "corpus": (null_str,) * 2,
    }
    scope_keys = [
        struct(lit(scope).alias("scope"), array(*cols).alias("names"))
        for scope, cols in scopes.items()
    ]
    exploded = sketches.select(
        "*", posexplode(array(*scope_keys)).alias("breadth", "pool")
    )
    merged = exploded.groupBy("pool").agg(
        F.sum("n_docs").alias("n_docs"),
        *(kll_merge_agg_double(name).alias(name) for name in SIGNALS),
    )
    bounds = struct(
        "pool.scope",
        *(
            _signal_bounds(name, signal, iqr_multiplier).alias(name)
            for name, signal in SIGNALS.items()
        ),
    )
    eligible = merged.filter(
        (col("n_docs") >= min_docs) | (col("pool.scope") == "corpus")
    )
    return (
        exploded.select("group", "breadth", "pool")
        .join(eligible.select("pool", bounds.alias("limits")), "pool")
        .groupBy("group")
        .agg(min_by("limits", "breadth").alias("limits"))
        .select("group", "limits.*")
    )


def evaluate_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_docs: int = 100
) -> DataFrame:
    """Return :func:`compute_text_counts` plus ``base_failed``, ``failed_rules``, ``scope`` and ``kept`` per input row.

    ``base_failed`` flags texts with fewer than 50 words, or with over half their words in repeated trigrams.
    ``failed_rules`` lists the signals outside their group's inclusive bounds. A document is kept if it passes both
    checks. Sketches are exact up to 2,048 documents and accurate to about 0.15 percentiles beyond that.

    Null text is treated as empty, so it fails the base rules. A null language or source forms its own group. Duplicate
    rows are each counted and evaluated, a null ``doc_id`` is preserved, other columns are ignored, and empty input
    returns no rows. Texts are never truncated.
    """
    counts = stage(compute_text_counts(docs), "text-counts")
    sketches = stage(sketch_groups(counts), "signal-sketches")
    thresholds = stage(
        learn_thresholds(sketches, iqr_multiplier, min_docs), "thresholds"
    )
    size_bytes = (
        thresholds.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    violations = [
        when(
            ~_signal_value(signal).between(col(f"{name}.low"), col(f"{name}.high")),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    failed_rules = array_compact(array(*violations))
    return counts.join(broadcast_if_small(thresholds, size_bytes), "group").select(
        *counts.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        "scope",
    )


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_docs: int = 100
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, with all columns unchanged."""
    join_keys = [*IDENTITY_COLUMNS, "group"]
    rejected = (
        evaluate_quality_rules(docs, iqr_multiplier, min_docs)
        .filter(~col("kept"))
        .select(*join_keys)
    )
    return (
        packed(docs, *identity_columns(), _group_key())
        .join(rejected.hint("shuffle_hash"), join_keys, "left_anti")
        .select("row.*")
    )


def _group_key() -> Column:
    return struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    ).alias("group")


def _signal_value(signal: Signal) -> Column:
    return col(signal.part) / greatest(signal.whole, lit(1))


def _signal_bounds(sketch_col: str, signal: Signal, iqr_multiplier: float) -> Column:
    q1, q3 = (
        kll_sketch_get_quantile_double(sketch_col, lit(rank)) for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
    low = q1 - margin if signal.two_sided else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    triples = arrays_zip(*(F.slice(words, start, n_trigrams) for start in (1, 2, 3)))
    trigrams = transform(
        triples,
        lambda t, i: struct(
            concat_ws(" ", t["0"], t["1"], t["2"]).alias("words"), i.alias("at")
        ),
    )

    def find_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda t, i: (t.words == get(ordered, i - 1).words)
            | (t.words == get(ordered, i + 1).words),
        )

    positions = transform(
        bind_once(sort_array(trigrams), find_duplicates),
        lambda t: array(t.at, t.at + 1, t.at + 2),
    )
    return size(array_distinct(flatten(positions)))
