"""Joins that are robust to key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyward.session import parallelism

# The minimum support that Spark's freqItems accepts.
_MIN_HOT_KEY_FRACTION = 0.0001


def join_months(df: DataFrame, monthly_df: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``date`` with a table of one row per month, which is always small enough to broadcast.

    There are few months and each holds a large share of ``df``, so shuffling on them would not scale.
    """
    return df.join(broadcast(monthly_df), "date", how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed ``df`` with a ``lookup_df`` of one row per key, salting the hot keys.

    A shuffle-free first pass finds the keys that would overload a task. Their rows are salted with a hash of
    ``salt_columns`` and their lookup rows are replicated for every salt value; other keys join as usual.
    The join is null-safe. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    num_salts = parallelism(df.sparkSession)
    key_hash = xxhash64(*join_keys)
    hot_key_fraction = max(0.5 / num_salts, _MIN_HOT_KEY_FRACTION)
    is_hot_key = key_hash.isin(
        df.select(key_hash.alias("key")).freqItems(["key"], hot_key_fraction).first()[0]
    )

    salt = when(is_hot_key, pmod(F.hash(*salt_columns), lit(num_salts))).otherwise(0)
    exploded_salts = explode(
        sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    )
    key_aliases = {key: f"_lookup_{key}" for key in (*join_keys, "_salt")}
    salted_lookup_df = lookup_df.withColumn("_salt", exploded_salts).withColumnsRenamed(
        key_aliases
    )
    join_conditions = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in key_aliases.items()
    ]
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup_df, join_conditions, how)
        .drop("_salt", *key_aliases.values())
    )
