"""SimHash fingerprinting and near-duplicate search. No Python runs on executors.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.hot_keys import join_skewed_groups
from meterworks.operators.frames import alias_columns, union_by_name
from meterworks.session import materialize, materialize_large

BITS = 64
# Cap the term length used for weighting, so a single URL or checksum cannot dominate every bit.
_MAX_WEIGHTED_LENGTH = 10
# Comparisons run much faster in a join than in a lambda, so each join part can span this many tiles.
_TILES_PER_PART = 64


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit SimHash ``fingerprint`` of its full ``text``.

    Each lowercased term votes for the bits set in its hash and against the rest, weighted by its
    squared length. Length is a proxy for rarity and, unlike corpus frequency, keeps fingerprints
    comparable across corpora. Votes are partially aggregated before the shuffle.

    Tied bits are 0, and null, empty or blank texts get fingerprint 0. Rows with the same keys and
    text are deduplicated, null keys are kept, and no other columns are read. Counts are exact for
    texts of up to 200 MB.
    """
    key_exprs = alias_columns(
        **{f"key{i}": F.col(key) for i, key in enumerate(keys)},
        version="xxhash64(text)",
    )
    texts = docs.select(*key_exprs, "text")
    group_cols = texts.columns[:-1]
    terms = texts.select(
        *group_cols, F.explode_outer(F.split(F.lower("text"), r"\s")).alias("term")
    )
    weights = F.lit([length**2 for length in range(_MAX_WEIGHTED_LENGTH + 1)])
    weight = F.get(
        weights, F.expr(f"least(nvl(length(term), 0), {_MAX_WEIGHTED_LENGTH})")
    )
    votes = terms.select(
        *group_cols, *alias_columns(hash="xxhash64(term)", weight=weight)
    )

    # Each 64-bit sum packs two 32-bit counters, so it counts the votes for two bits at once.
    half = BITS // 2
    sums = ", ".join(
        f"sum((shiftright(hash, {bit}) & {1 << half | 1}L) * weight)"
        for bit in reversed(range(half))
    )
    vote_totals = votes.groupBy(*group_cols).agg(
        *alias_columns(in_favour=f"array({sums})", total="sum(weight)")
    )
    high, low = (
        f"bigint(2 * {count} > total)"
        for count in (f"shiftright(pair, {half})", f"(pair & {2**half - 1}L)")
    )
    fingerprint = f"aggregate(in_favour, 0L, (bits, pair) -> shiftleft(bits, 1) | shiftleft({high}, {half}) | {low})"
    return vote_totals.select(*group_cols[:-1], F.expr(fingerprint)).toDF(
        *keys, "fingerprint"
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def _table_masks_sql(radius: int, blocks: int) -> str:
    """Build a SQL array with the prefix bit ``mask`` of each permutation table.

    Fingerprints within ``radius`` bits differ in at most that many blocks, so they share a prefix in some table.
    ``skipped`` is a bitmask of the non-prefix blocks that come before the last prefix block.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {BITS}."
        )
    tables = []
    for prefix_blocks in combinations(range(blocks), blocks - radius):
        mask = sum(1 << bit for bit in range(BITS) if bit % blocks in prefix_blocks)
        skipped = sum(
            1 << block
            for block in range(prefix_blocks[-1])
            if block not in prefix_blocks
        )
        tables.append(
            f"struct({mask - (mask >> 63 << 64)}L AS mask, {skipped}L AS skipped)"
        )
    return f"array({', '.join(tables)})"


def _match_condition_sql(radius: int, blocks: int) -> str:
    """Build a SQL predicate matching bucket entries ``one`` and ``other`` that differ in 1 to ``radius`` bits.

    To avoid duplicates, a pair matches only in the first table that finds it, where all skipped blocks differ.
    """
    diff_bits = "(one.fingerprint ^ other.fingerprint)"
    skipped = f"{_table_masks_sql(radius, blocks)}.skipped[one.table]"
    diff_blocks = " | ".join(
        f"shiftrightunsigned({diff_bits}, {shift})" for shift in range(0, BITS, blocks)
    )
    return f"bit_count({diff_bits}) <= {radius} AND {diff_bits} != 0 AND ({skipped} & ~({diff_blocks})) = 0"


def _find_matched_entries(
    distinct_df: DataFrame, radius: int, blocks: int, part_rows: int
) -> DataFrame:
    """Return the ``table``, ``prefix`` and ``fingerprint`` of every entry with a match in its bucket.

    Most bucket collisions are false positives, and their number grows quadratically with corpus size. A semi
    join filters them out in compiled code without materializing pairs, and stops at an entry's first match.
    Skewed buckets are salted into parts that are compared pairwise. Only those buckets' sizes are broadcast.
    """
    entries = distinct_df.selectExpr(
        "fingerprint",
        f"posexplode({_table_masks_sql(radius, blocks)}.mask) AS (table, mask)",
    )
    entries = entries.withColumn("prefix", F.expr("fingerprint & mask"))
    skewed_buckets = materialize_large(
        entries.groupBy("table", "prefix").count().filter(f"count > {part_rows}")
    )
    n_parts = f"ceil(nvl(count, 1) / {part_rows})"
    salt_cols = alias_columns(
        part=f"pmod(xxhash64(fingerprint), {n_parts})",
        partner=f"explode(sequence(0, {n_parts} - 1))",
    )
    salted = entries.join(
        F.broadcast(skewed_buckets), ["table", "prefix"], "left"
    ).select("*", *salt_cols)
    # The key is symmetric in the two parts, so both sides of the join reuse one shuffle.
    pair_key = f"least(part, partner) * {n_parts} + greatest(part, partner)"
    keyed = salted.select(
        "table", "prefix", "fingerprint", *alias_columns(meeting=pair_key)
    )
    keys_equal = " AND ".join(
        f"one.{key} = other.{key}" for key in ("prefix", "table", "meeting")
    )
    condition = F.expr(f"{keys_equal} AND {_match_condition_sql(radius, blocks)}")
    return (
        keyed.alias("one")
        .join(keyed.hint("merge").alias("other"), condition, "left_semi")
        .drop("meeting")
        .distinct()
    )


def _find_neighbours(
    distinct_df: DataFrame, radius: int, blocks: int, tile_rows: int
) -> DataFrame:
    """Return each ``fingerprint`` with arrays of ``near`` entries. Each neighbour appears once across its rows.

    Only entries with a match are aggregated. Buckets that are still skewed are split into tiles, and
    each pair of tiles is compared independently.
    """
    matched = _find_matched_entries(
        distinct_df, radius, blocks, tile_rows * _TILES_PER_PART
    )
    enriched = matched.join(
        distinct_df.select("fingerprint", *alias_columns(entry="struct(*)")),
        "fingerprint",
    )
    entries = materialize_large(enriched.drop("fingerprint"))
    bucket_sizes = materialize(entries.groupBy("table", "prefix").count())
    tiled = join_skewed_groups(
        entries, bucket_sizes, ["table", "prefix"], "count"
    ).select(
        "table", "prefix", "entry", *alias_columns(n_tiles=f"ceil(count / {tile_rows})")
    )
    tile = alias_columns(tile="pmod(xxhash64(entry.fingerprint), n_tiles)")
    by_tile = tiled.groupBy("table", "prefix", "n_tiles", *tile)
    tiles = materialize_large(by_tile.agg(F.collect_list("entry").alias("entries")))
    all_tile_ids = "explode(sequence(0, n_tiles - 1))"
    left = tiles.select(
        "table",
        "prefix",
        *alias_columns(our_tile="tile", their_tile=all_tile_ids, ours="entries"),
    )
    right = tiles.select(
        "table",
        "prefix",
        *alias_columns(our_tile=all_tile_ids, their_tile="tile", theirs="entries"),
    )
    tile_pairs = left.join(right, ["table", "prefix", "our_tile", "their_tile"])
    probes = tile_pairs.select(
        "table", "theirs", F.explode("ours.fingerprint").alias("fingerprint")
    )
    neighbours_sql = f"filter(theirs, other -> {_match_condition_sql(radius, blocks)})"
    return probes.alias("one").select(
        "fingerprint", *alias_columns(near=neighbours_sql)
    )


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6, tile_rows: int = 256
) -> DataFrame:
    """Return all fingerprint pairs with ``one < other`` and a Hamming ``distance`` of at most ``radius``."""
    distinct_df = materialize(fingerprints_df.select("fingerprint").dropna().distinct())
    pairs = _find_neighbours(distinct_df, radius, blocks, tile_rows).select(
        *alias_columns(one="fingerprint", other="explode(near.fingerprint)")
    )
    return pairs.filter("one < other").withColumn(
        "distance", F.expr("bit_count(one ^ other)")
    )


def summarise_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6, tile_rows: int = 256
) -> DataFrame:
    """For each ``doc_id`` and ``fingerprint``, summarise the other rows within Hamming distance ``radius``.

    ``n_near`` is the neighbour count, and ``first_near_id`` is the minimum ID of the row and its neighbours.
    The search is exact. Duplicate fingerprints, including duplicate rows, are counted rather than paired.
    Rows with a null fingerprint are dropped. Increasing ``blocks`` gives more tables with smaller buckets.
    """
    fingerprints_df = materialize(
        fingerprints_df.select("doc_id", "fingerprint").filter(
            "fingerprint IS NOT NULL"
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            *alias_columns(copies="count(*)", first_id="min(doc_id)")
        )
    )
    stat_cols = alias_columns(
        found="aggregate(near.copies, 0L, (total, n) -> total + n)",
        first_id="array_min(near.first_id)",
    )
    neighbour_stats = _find_neighbours(distinct_df, radius, blocks, tile_rows).select(
        "fingerprint", *stat_cols
    )
    totals = alias_columns(
        copies="sum(copies)",
        n_near="sum(nvl(found, copies)) - 1",
        first_near_id="min(first_id)",
    )
    summary = materialize(
        union_by_name(distinct_df, neighbour_stats).groupBy("fingerprint").agg(*totals)
    )
    joined = join_skewed_groups(fingerprints_df, summary, ["fingerprint"], "copies")
    return joined.select("doc_id", "fingerprint", "n_near", "first_near_id")
