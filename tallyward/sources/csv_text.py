"""Parse CSV text into numbered records, and records into cells.

Cells are comma-separated. A quote at the start of a cell opens quoted text, which may contain commas, line breaks and
doubled quotes; anywhere else it is a literal character. Lines end in LF or CRLF. Empty lines and a leading byte-order
mark are ignored. The header is record 0. An unclosed quote at the end of a file is an error.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lead,
    lit,
    ltrim,
    max_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyward.functions.text import raise_unreadable_file
from tallyward.plans.lineage import stage

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_OPEN_QUOTED_TEXT_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+'
_STRAY_QUOTE_PATTERN = r'(?<=[^,\n])"'
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|{_OPEN_QUOTED_TEXT_PATTERN}"?|{_STRAY_QUOTE_PATTERN}|\r(?!\n))++'
)
_BALANCED_QUOTES_PATTERN = (
    rf'\A(?:[^"]++|{_OPEN_QUOTED_TEXT_PATTERN}"|{_STRAY_QUOTE_PATTERN})*+\z'
)
_CELL_AFTER_COMMA_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'
# Quoted text is a sequence of quoted segments; the boundary between two adjacent segments is an escaped quote.
_QUOTED_SEGMENT_PATTERN = r'\G"([^"]*+)"(?=("?))'

# Maximum record size in bytes that a task will hold in memory. Only a misplaced quote produces a longer record.
_LONGEST_RECORD = 256 * 1024 * 1024
_UNCLOSED_QUOTE_MESSAGE = "a quoted cell is never closed"


def records(content_col: str) -> Column:
    """Split a column of whole-file contents into arrays of records. Validate the result with :func:`complete`."""
    return regexp_extract_all(
        ltrim(content_col, lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN), 0
    )


def complete(records: str) -> Column:
    """Return the records unchanged, or raise an error naming ``file_name`` if the last one has an unclosed quote."""
    last = try_element_at(records, lit(-1))
    return when(
        _has_unclosed_quote(last), raise_unreadable_file(_UNCLOSED_QUOTE_MESSAGE)
    ).otherwise(col(records))


def first_record(content_col: str) -> Column:
    """Return the first record without parsing the rest of the file, or null for an empty file."""
    return regexp_substr(
        ltrim(content_col, lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN)
    )


def cells(record: Column) -> Column:
    """Split a record into raw cells. Records without quotes use a cheaper plain split."""
    quote_aware = regexp_extract_all(
        concat(lit(","), record), lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def unescaped(cell: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a raw cell from :func:`cells`."""
    return when(
        cell.startswith('"'), regexp_replace(cell, _QUOTED_SEGMENT_PATTERN, "$1$2")
    ).otherwise(cell)


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Build rows of ``file_name``, ``record_no`` and ``record`` from files read in blocks by multiple tasks.

    ``lines`` has ``file_name``, ``block`` (its offset in the file), a ``line_id`` that increases within a block, and
    ``line`` without its LF. A task cannot know whether its block starts inside quoted text (state 1) or outside
    (state 0), so it parses for both. Composing the blocks' state transitions then resolves each actual start state.
    Only the lines of multiline records are regrouped.
    """
    by_block = Window.partitionBy("file_name", "block").orderBy("line_id")
    by_file = Window.partitionBy("file_name").orderBy("block")
    line = col("line")
    has_text = ~col("line").isin("", "\r")

    transitions = array(
        *(
            _has_unclosed_quote(text).cast("int")
            for text in (line, concat(lit('"'), line))
        )
    )
    record_counts = array(
        *(
            count_if(has_text & (col("before")[state] == 0)).over(by_block)
            for state in (0, 1)
        )
    )
    end_states = transform("before", lambda state: get("moves", state))
    lines = lines.withColumn("moves", transitions).transform(
        _with_start_state, by_block
    )
    lines = stage(
        lines.withColumns({"begun": record_counts, "after": end_states}).drop("moves"),
        "lines",
    )

    def resolve(per_state_col: str) -> Column:
        return get(per_state_col, "state")

    is_unclosed = lead("block").over(by_file).isNull() & (resolve("moves") == 1)
    offset = F.sum(resolve("begun")).over(by_file) - resolve("begun")
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(
            max_by("after", "line_id").alias("moves"),
            max_by("begun", "line_id").alias("begun"),
        )
        .transform(_with_start_state, by_file)
        .withColumn("state", col("before")[0])
        .withColumn(
            "earlier",
            when(is_unclosed, raise_unreadable_file(_UNCLOSED_QUOTE_MESSAGE)).otherwise(
                offset
            ),
        )
    )
    numbered = (
        lines.join(
            stage(blocks.select("file_name", "block", "state", "earlier"), "blocks"),
            ["file_name", "block"],
        )
        .withColumn("record_no", col("earlier") + resolve("begun") - 1)
        .withColumn("is_part", resolve("before") + resolve("after") > 0)
    )
    single_line = numbered.filter(has_text & ~col("is_part")).select(
        "file_name", "record_no", line.alias("record")
    )
    multiline = _join_record_lines(numbered.filter("is_part"))
    return single_line.unionByName(multiline).withColumn(
        "record", regexp_replace("record", r"\r\z", "")
    )


def _has_unclosed_quote(text: Column) -> Column:
    return ~text.rlike(_BALANCED_QUOTES_PATTERN)


def _with_start_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``before``: each row's start state, for both possible initial states of its window partition.

    ``moves`` maps a row's start state to its end state, so a row either preserves, toggles or sets the state.
    A row's start state is therefore the last state set, flipped once for each toggle since then.
    """
    from_outside = col("moves")[0]
    from_inside = col("moves")[1]
    preceding_rows = order.rowsBetween(Window.unboundedPreceding, -1)
    last_set = F.last(
        when(from_outside == from_inside, from_outside + col("swaps")), True
    ).over(preceding_rows)
    start_states = (
        ((coalesce(last_set, lit(initial)) + col("swaps")) % 2).cast("int")
        for initial in (0, 1)
    )
    with_toggle_counts = rows.withColumn(
        "swaps", count_if(from_outside > from_inside).over(preceding_rows)
    )
    return with_toggle_counts.withColumn("before", array(*start_states)).drop("swaps")


def _join_record_lines(lines: DataFrame) -> DataFrame:
    by_record = lines.groupBy("file_name", "record_no")
    oversized = by_record.agg(F.sum(octet_length("line") + 1).alias("size")).filter(
        col("size") > _LONGEST_RECORD
    )
    oversized.select(
        raise_unreadable_file(f"a record runs on for over {_LONGEST_RECORD} bytes")
    ).first()
    sorted_lines = sort_array(collect_list(struct("block", "line_id", "line")))
    return by_record.agg(array_join(sorted_lines["line"], "\n").alias("record"))
