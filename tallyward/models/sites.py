"""The site key, which the models use to learn per-site baselines."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64


def site_key() -> Column:
    """Return a 64-bit hash key of the organisation code and name.

    A multi-site provider files one return per site under a single code, so grouping by code alone would mix dissimilar
    sites. Hashing keeps long names out of shuffles; a rare collision only merges two sites' histories.
    """
    return xxhash64("org_code", "org_name")
