"""An exact similarity join on sets of word shingles, filtered by prefixes under several global orders.

Two sets that are similar enough share a token among their first few, whatever the order of tokens.
Each order therefore gives a filter that loses nothing, and only pairs that pass all are verified:

1. In ascending hash order, a lengthened prefix must share many tokens with other texts. This needs
   no statistics and no pairs, and settles most of a corpus.
2. In rarest-first order, equal prefix tokens bring candidates together. Boilerplate comes last here.
3. In further hash orders, the prefixes of each candidate pair must meet too.

Shingles are compared by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.llm.hot_keys import join_skewed_groups, join_salted
from meterworks.llm.texts import (
    Flat,
    list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_positions,
    make_text_udf,
    to_utf8_bytes,
)
from meterworks.operators.frames import broadcast_if_small, alias_columns, union_by_name
from meterworks.operators.graphs import connected_components
from meterworks.session import materialize, materialize_large, trigger_cleanup

# The first filter lengthens each prefix by this percentage of its set, and demands as many shared tokens.
_EXTRA_PERCENT = 10
# The texts that share a prefix token are dealt out in groups of about this many.
_TILE_ROWS = 512


@dataclass(frozen=True)
class Similarity:
    """Texts link if the Jaccard similarity of their shingles of ``width`` words is ``percent`` or more.

    Words are separated by ASCII white space, and A to Z are lower-cased. A text of fewer words is one
    shingle, and a text without words, or null, has none and links with nothing. ``orders`` is the number of
    hash orders in which a candidate pair is tested; it changes the cost and never the result.
    """

    width: int = 5
    percent: int = 75
    orders: int = 2

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width and the orders must be positive, and the percentage from 1 to 100."
            )

    @property
    def extra_percent(self) -> int:
        """How much of a set its lengthened prefix must share with that of any partner."""
        return min(_EXTRA_PERCENT, self.percent)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingle hashes of each text in ascending order, and where those of each text start."""
        flat = Flat.of_bytes([text.lower() for text in to_utf8_bytes(texts)])
        words = flat.words(
            (flat.codes != 0x20) & ((flat.codes < 0x09) | (flat.codes > 0x0D))
        )
        positions, bounds = words.spaced(self.width)
        line = np.zeros(bounds[-1] + self.width, np.uint64)
        line[positions] = words.hashes()
        factors = splitmix64(np.arange(self.width)) | np.uint64(1)
        windows = sum(
            line[place : place + bounds[-1]] * factor
            for place, factor in enumerate(factors)
        )
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.width + 1, n_words > 0)
        offsets = lengths_to_offsets(counts)
        tokens = windows[
            offsets_to_positions(offsets) + np.repeat(bounds[:-1], counts)
        ].view(np.int64)
        for first, stop in pairwise(offsets.tolist()):
            tokens[first:stop].sort()
        fresh = np.diff(tokens, prepend=0) != 0
        fresh[offsets[:-1][counts > 0]] = True
        return tokens[fresh], lengths_to_offsets(fresh)[offsets]

    def long_prefixes(self, texts: pa.Array) -> pa.Array:
        """The size of each set, and all but the part of it that a partner would have to share beyond the extra."""
        tokens, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        lengths = sizes - sizes * (self.percent - self.extra_percent) // 100
        prefixes = list_array(
            tokens[offsets_to_positions(offsets) < np.repeat(lengths, sizes)],
            lengths_to_offsets(lengths),
        )
        return pa.StructArray.from_arrays([sizes, prefixes], ["size", "prefix"])

    def allows(self, overlap: str, size: str, other_size: str) -> Column:
        """Whether sets of these sizes link if they have this many tokens in common."""
        return F.expr(
            f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size} + {other_size})"
        )


def _group_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``digest`` of each document, and per digest the least id ``node`` and the number of ``copies``."""
    digest = F.struct(*alias_columns(owner="xxhash64(text)", check="xxhash64(1, text)"))
    members = materialize(docs.groupBy("doc_id").agg(F.min(digest).alias("digest")))
    return members, members.groupBy("digest").agg(
        *alias_columns(node="min(doc_id)", copies="count(*)")
    )


def _find_isolated_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """The ``owner`` hash and set ``size`` of the texts whose prefix shares too little to link with any other."""
    prefix = make_text_udf(
        similarity.long_prefixes, "size bigint, prefix array<bigint>"
    )("text")
    prefixes = docs.select(*alias_columns(owner="xxhash64(text)", set=prefix))
    tokens = prefixes.select(
        "owner", "set.size", F.explode("set.prefix").alias("token")
    )
    holders = tokens.groupBy("token").agg(
        *alias_columns(owner="min(owner)", last="max(owner)", size="max(size)")
    )
    unshared = holders.filter("owner = last").groupBy("owner", "size").count()
    shared = (
        f"size - size * {similarity.percent - similarity.extra_percent} div 100 - count"
    )
    return unshared.filter(
        f"100 * ({shared}) < {similarity.extra_percent} * size"
    ).select("owner", "size")


def _prefilter_candidates(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents, their classes of equal texts, and the ``tokens`` of the classes that pass the first filter."""
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    members, classes = _group_exact_duplicates(docs)
    classes = materialize_large(
        classes.select("*", "digest.owner").join(
            _find_isolated_texts(docs, similarity), "owner", "left"
        )
    )
    trigger_cleanup(docs.sparkSession)
    wanted = broadcast_if_small(
        classes.filter("size IS NULL").select(F.col("node").alias("doc_id"), "owner")
    )
    texts = docs.withColumn("owner", F.xxhash64("text")).join(
        wanted, ["doc_id", "owner"], "left_semi"
    )
    tokens = make_text_udf(
        lambda part: list_array(*similarity.shingles(part)), "array<bigint>"
    )("text")
    sets = texts.distinct().select(*alias_columns(node="doc_id", tokens=tokens))
    return (
        members,
        classes,
        materialize_large(sets.withColumn("size", F.size("tokens").cast("bigint"))),
    )


def _build_rarest_first_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The shared tokens of each prefix in rarest-first order, with the number of tokens ``left`` from there on."""
    tokens = sets.select("node", "size", F.explode("tokens").alias("token"))
    frequencies = materialize_large(tokens.groupBy("token").count().filter("count > 1"))
    left = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "token")
    )
    ranked = join_skewed_groups(tokens, frequencies, ["token"], "count").select(
        "token", "node", "size", left.alias("left")
    )
    prefixes = materialize_large(
        ranked.filter(f"100L * left >= {similarity.percent} * size")
    )
    return prefixes.withColumn("component", F.col("node"))


def _select_likely_pairs(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """One likely partner for each text, from another ``component``: the one with the least before a shared token."""
    prefixes = prefixes.select("token", "node", "size", "left", "component")
    leader = alias_columns(
        leader="max(struct(left / size, node, size, left, component))", count="count(*)"
    )
    leaders = materialize(prefixes.groupBy("token").agg(*leader).filter("count > 1"))
    offers = join_skewed_groups(prefixes, leaders, ["token"], "count").filter(
        "component != leader.component"
    )
    offers = offers.filter(
        similarity.allows("least(left, leader.left)", "size", "leader.size")
    )
    chosen = offers.groupBy("node").agg(F.max("leader")["node"].alias("leader"))
    return chosen.select(
        *alias_columns(source="least(node, leader)", target="greatest(node, leader)")
    ).distinct()


def _find_cross_component_tokens(prefixes: DataFrame) -> DataFrame:
    """The prefix tokens that several components hold. A text is ``minor`` unless its component is the commonest."""
    shares = prefixes.groupBy("token", "component").count()
    contents = alias_columns(
        count="sum(count)", n_major="max(count)", major="max_by(component, count)"
    )
    tokens = materialize(
        shares.groupBy("token").agg(*contents).filter("n_major < count")
    )
    entries = join_skewed_groups(prefixes, tokens, ["token"], "count")
    return materialize(
        entries.withColumn("minor", F.expr("component != major")).drop("major")
    )


def _generate_remaining_pairs(
    contested: DataFrame, similarity: Similarity
) -> DataFrame:
    """All pairs that could link and whose ``component`` still differs.

    Every pair has a minor text, so a large group of near copies is neither paired with itself nor
    copied: it is dealt out in tiles, which the minor texts visit. The smaller set of a pair must have
    enough tokens left to match a set of its own size, which keeps shared templates out.
    """
    entries = contested.withColumn(
        "may_be_smaller", similarity.allows("left", "size", "size")
    )
    entry = "struct(size, node, left, component)"
    smaller = (
        f"struct(true AS visitor_is_smaller, ceil(count / {_TILE_ROWS}) AS n_tiles)"
    )
    larger = (
        f"struct(false AS visitor_is_smaller, ceil(n_major / {_TILE_ROWS}) AS n_tiles)"
    )
    either = f"array({smaller}, {larger})"
    visitors = entries.filter("minor").selectExpr(
        "token",
        f"{entry} AS one",
        f"inline(if(may_be_smaller, {either}, array({larger})))",
    )
    hosts = entries.selectExpr(
        "token",
        f"{entry} AS other",
        f"inline(if(may_be_smaller AND NOT minor, {either}, array({smaller})))",
    )
    met = visitors.withColumn("tile", F.expr("explode(sequence(0, n_tiles - 1))")).join(
        hosts.withColumn("tile", F.expr("pmod(xxhash64(other.node), n_tiles)")),
        ["token", "visitor_is_smaller", "tile"],
    )
    met = met.filter(
        "(one < other) = visitor_is_smaller AND one.component != other.component"
    )
    met = met.filter(
        similarity.allows("least(one.left, other.left)", "one.size", "other.size")
    )
    return met.select(
        *alias_columns(
            source="least(one.node, other.node)",
            target="greatest(one.node, other.node)",
        )
    ).distinct()


def _rotated_prefix_sql(
    tokens: str, size: str, order: int, similarity: Similarity
) -> str:
    """The prefix of ascending tokens in the order that starts part of the way around the circle of hashes."""
    start = (2 * order + 1) * 2**63 // similarity.orders - 2**63
    length = f"int({size} - ({similarity.percent} * {size} + 99) div 100 + 1)"
    return f"slice(concat({tokens}, {tokens}), size(filter({tokens}, token -> token < {start}L)) + 1, {length})"


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """The candidates that pass the filter of every hash order and then prove similar, with their ``overlap``."""
    candidates = materialize(candidates)
    trigger_cleanup(sets.sparkSession)
    ends = candidates.select(F.explode(F.array("source", "target")).alias("node"))
    sets = sets.join(broadcast_if_small(ends), "node", "left_semi")
    ours = join_salted(
        candidates,
        sets.select(*alias_columns(source="node", ours="tokens", size="size")),
        "source",
        "target",
    )
    theirs = sets.select(
        *alias_columns(target="node", theirs="tokens", other_size="size")
    )
    filters = " AND ".join(
        f"arrays_overlap({_rotated_prefix_sql('ours', 'size', order, similarity)}, "
        f"{_rotated_prefix_sql('theirs', 'other_size', order, similarity)})"
        for order in range(similarity.orders)
    )
    # As a generator's output, the overlap is computed once rather than again inside the filter.
    overlap = F.explode(
        F.array(F.expr(f"if({filters}, size(array_intersect(ours, theirs)), 0)"))
    )
    pairs = join_salted(ours, theirs, "target", "source").withColumn("overlap", overlap)
    return pairs.filter(similarity.allows("overlap", "size", "other_size")).drop(
        "ours", "theirs"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.drop("component").join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The ``component`` of every linked ``node``.

    Each text is verified against one likely partner, which joins up most groups. That is repeated
    while it halves a large number of open meetings. Then all that are left are verified.
    """

    def joined_up(candidates: DataFrame, *known: DataFrame) -> DataFrame:
        links = union_by_name(
            _verify_candidates(candidates, sets, similarity),
            *(stars.toDF("source", "target") for stars in known),
        )
        found = materialize(connected_components(links))
        trigger_cleanup(sets.sparkSession)
        return found

    prefixes = _build_rarest_first_prefixes(sets, similarity)
    components = joined_up(_select_likely_pairs(prefixes, similarity))
    before = math.inf
    while True:
        contested = _find_cross_component_tokens(_with_component(prefixes, components))
        n_entries, n_meetings = contested.selectExpr(
            "count(*)", "nvl(sum(if(minor, count, 0D)), 0)"
        ).first()
        if not _TILE_ROWS * n_entries < n_meetings <= before / 2:
            return joined_up(
                _generate_remaining_pairs(contested, similarity), components
            )
        components = joined_up(_select_likely_pairs(contested, similarity), components)
        before = n_meetings


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Every link between two different texts: their least ids ``source`` and ``target``, and their ``jaccard``.

    The result grows with the square of a group of near copies; :func:`near_copy_classes` does not.
    """
    sets = _prefilter_candidates(docs, similarity)[2]
    prefixes = _build_rarest_first_prefixes(sets, similarity)
    links = _verify_candidates(
        _generate_remaining_pairs(_find_cross_component_tokens(prefixes), similarity),
        sets,
        similarity,
    )
    return links.select(
        "source",
        "target",
        *alias_columns(jaccard="overlap / (size + other_size - overlap)"),
    )


def near_copy_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Per ``doc_id`` its ``n_shingles`` and the least id that links lead to, ``component_id``.

    The components are exact, and a similarity exactly on the threshold links. Equal texts are reduced
    to one first, and pairs that are already connected are never formed.

    Rows without an id are left out. Rows that repeat an id count as one, with the text whose hash is
    least. No rows give no rows, and no column but ``doc_id`` and ``text`` is read.
    """
    members, classes, sets = _prefilter_candidates(docs, similarity)
    sized = classes.join(
        sets.select("node", F.col("size").alias("counted")), "node", "left"
    )
    groups = _with_component(sized, _find_components(sets, similarity)).select(
        "digest", "copies", "component", *alias_columns(n_shingles="nvl(size, counted)")
    )
    return join_skewed_groups(
        members, materialize(groups), ["digest"], "copies"
    ).select(
        "doc_id",
        "n_shingles",
        *alias_columns(component_id="if(n_shingles = 0, doc_id, component)"),
    )


def deduplicate_similar_texts(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """The rows, unchanged, that are not linked to a lesser ``doc_id``. Rows that share an id stay or go together."""
    surplus = materialize(
        near_copy_classes(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(surplus), docs["doc_id"] == surplus["doc_id"], "left_anti"
    )
