"""Skew-resistant joins for data in which a hot key accounts for a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOT_KEYS = 1_000
_SALTS = 1_024


def broadcast_largest_groups(
    groups: DataFrame, keys: list[str], size: str
) -> DataFrame:
    """Return the 1,000 largest groups by ``size``, excluding singletons, with a broadcast hint."""
    return F.broadcast(
        groups.filter(F.col(size) > 1).orderBy(F.desc(size), *keys).limit(_HOT_KEYS)
    )


def join_skewed_groups(
    members: DataFrame,
    groups: DataFrame,
    keys: list[str],
    size: str,
    by_hash: bool = False,
) -> DataFrame:
    """Inner join ``members`` to ``groups``, which has one narrow row per group with its row count in ``size``.

    The 1,000 largest groups are broadcast, so their members are not shuffled. Every other group holds
    less than 0.1% of the rows, and ``by_hash`` uses a shuffle hash join for those to avoid a sort. Both
    inputs are read more than once.
    """
    hot_groups = broadcast_largest_groups(groups, keys, size)
    remaining = members.join(hot_groups, keys, "left_anti")
    return members.join(hot_groups, keys).unionByName(
        remaining.join(groups.hint("shuffle_hash") if by_hash else groups, keys)
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join ``rows`` to a lookup table that has unique keys and rows too wide to broadcast.

    The join key is salted with a hash of ``salt_by``, and each lookup row is replicated only for the
    salt values that occur with its key.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(_SALTS)))
    replicated = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "salt"]).drop("salt")
