"""String normalization for codes, names and headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    raise_error,
    substring,
    upper,
    when,
)

# The characters with Unicode's White_Space property. Spark's default trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Trimming with a character list is slow, so strings that start and end with visible ASCII skip the trim.
    """
    text = col(text) if isinstance(text, str) else text
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase a code, name or region for comparison."""
    return upper(strip(text))


def has_text(name: str) -> Column:
    """Return a filter condition matching rows where the column is neither null nor empty."""
    return col(name) != ""


def raise_unreadable_file(reason: str) -> Column:
    """Return an expression that fails the job when evaluated, reporting the row's ``file_name`` and the reason."""
    return raise_error(concat(lit("cannot read "), "file_name", lit(f": {reason}")))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
