"""An exact self-join on the Jaccard similarity of sets.

Identical sets are deduplicated first. The rest become candidate pairs only if they share two of their
rarest items, or more where two are not selective enough. This combines the prefix, length and position
filters of Xiao, Wang, Lin and Yu (2008) with the partitioned signatures of Wang et al. (2016) and
the bitmap filter of Sandes, Teodoro and Melo (2020).
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    size,
    xxhash64,
)

from podium.operators.joins import pair_join, skew_join
from podium.operators.ranking import number_rows
from podium.sources.scratch import materialize, materialize_and_measure, release

_SET_COLS = ["set_id", "size", "bitmap"]
_SHARED_PER_PART = 10
_MIN_HOT_SIGNATURE_SETS = 16


def _compute_fingerprints(members_df: DataFrame, min_size: int) -> DataFrame:
    """Compute the `size`, 128-bit `set_id` hash and `bitmap` of each owner's set.

    Each item flips one bit, so the bitmaps' Hamming distance is at most the symmetric difference size.
    """
    hash_halves = [bit_xor(xxhash64(lit(seed), "item")) for seed in (1, 2)]
    return (
        members_df.groupBy("owner")
        .agg(
            concat_ws("-", *map(F.hex, hash_halves)).alias("set_id"),
            count("*").alias("size"),
            expr("bit_xor(shiftleft(1L, int(xxhash64(item) & 63)))").alias("bitmap"),
        )
        .filter(col("size") >= min_size)
    )


def _rank_items_by_rarity(
    members_df: DataFrame, fingerprints_df: DataFrame
) -> DataFrame:
    """Number each distinct set's items (`place`) in one global order, least frequent first."""
    distinct_sets_df = fingerprints_df.groupBy(_SET_COLS).agg(
        F.min("owner").alias("owner")
    )
    items_df = skew_join(members_df, distinct_sets_df, ["owner"])
    items_df = skew_join(
        items_df, members_df.groupBy("item").count(), ["item"], like=members_df
    )
    ranked_df = number_rows(
        items_df.drop("owner"), ["set_id"], ["count", "item"], "place"
    )
    return materialize(ranked_df.drop("count"))


def _depth(size_sql: str, part_size: float) -> str:
    """Build SQL for the depth that splits a set into 2^depth parts of up to about `part_size` items."""
    return f"int(greatest(ceil(log2(({size_sql}) / {part_size}D)), 0))"


def _group_items_by_part(
    items_df: DataFrame, threshold: Fraction, part_size: float
) -> GroupedData:
    """Hash each set's items into parts and group them by set, depth and part.

    The larger set of a pair determines the depth, so each set is split at every depth a match could use.
    """
    max_match_size = f"size * {threshold.denominator} div {threshold.numerator}"
    depths = (
        f"sequence({_depth('size', part_size)}, {_depth(max_match_size, part_size)})"
    )
    part = expr("pmod(hash(item), shiftleft(1, depth))").alias("part")
    exploded_df = items_df.withColumn("depth", explode(expr(depths)))
    return exploded_df.groupBy(*_SET_COLS, "depth", part)


def _compute_signatures(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate prefix-filter signatures from pairs of each set's rarest items.

    Of the first p + 1 items that two sets share, two must fall into the same one of p parts and form
    a signature. `place` is the later item's position and `reach` is an upper bound on the overlap.
    """
    num, denom = threshold.as_integer_ratio()
    # If one shared item is enough to meet the threshold, also pair each item with itself.
    item_pairs_sql = f"""flatten(transform(early, (later, place) -> transform(
        slice(early, 1, place + int(size * {num} <= {denom})),
        earlier -> struct(xxhash64(depth, earlier.item, later.item), later.place, later.reach))))"""
    max_overlap = "size - place + 1 + shiftleft(1, depth)"
    prefix_sql = f"""sort_array(collect_list(struct(place, item, {max_overlap} AS reach))
        FILTER (WHERE ({max_overlap}) * {denom} >= size * {num}))"""
    return (
        _group_items_by_part(items_df, threshold, _SHARED_PER_PART / float(threshold))
        .agg(expr(prefix_sql).alias("early"))
        .selectExpr(
            *_SET_COLS, f"inline({item_pairs_sql}) AS (signature, place, reach)"
        )
    )


def _extend_signatures(
    signatures_df: DataFrame, items_df: DataFrame, min_overlap: str
) -> DataFrame:
    """Extend each signature with every possible next shared item, recording the original as `parent`.

    A signature is also carried forward unextended if the items up to its end could meet `min_overlap`.
    """
    next_positions_df = signatures_df.selectExpr(
        "set_id",
        "signature AS parent",
        "reach + place + 1 AS bound",
        f"explode(sequence(place + 1, place + 1 + reach - {min_overlap})) AS place",
    )
    extended_df = next_positions_df.join(items_df, ["set_id", "place"]).selectExpr(
        *_SET_COLS,
        "xxhash64(parent, item) AS signature",
        "place",
        "bound - place",
        "parent",
    )
    sufficient_df = signatures_df.filter(f"reach - (size - place) >= {min_overlap}")
    return sufficient_df.selectExpr(
        *_SET_COLS,
        "xxhash64(signature) AS signature",
        "place",
        "reach",
        "signature AS parent",
    ).union(extended_df)


def _refine_hot_signatures(
    signatures_df: DataFrame, items_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Repeatedly extend hot signatures while doing so more than halves their candidate pairs.

    With few distinct items, two-item signatures alone would match a constant fraction of all pairs.
    """
    num, denom = threshold.as_integer_ratio()
    min_overlap = f"((size * {num} + {denom - 1}) div {denom})"
    finalized_dfs, keys = [], ["signature"]
    while True:
        signatures_df = materialize(signatures_df)
        stats_df = signatures_df.groupBy(keys).agg(
            F.pow(count("*"), 2).alias("pairs"),
            expr(f"sum(reach - {min_overlap} + 1) AS longer"),
        )
        hot_keys_df = stats_df.filter(
            f"pairs > greatest(2 * longer, {_MIN_HOT_SIGNATURE_SETS**2})"
        )
        hot_keys_df, hot_key_count = materialize_and_measure(hot_keys_df, count("*"))
        if not hot_key_count:
            return reduce(DataFrame.unionByName, finalized_dfs, signatures_df)
        hot_signatures_df = skew_join(signatures_df, hot_keys_df, keys, "left_semi")
        extended_df = materialize(
            _extend_signatures(hot_signatures_df, items_df, min_overlap)
        )
        pair_counts = (
            extended_df.groupBy("parent", *keys)
            .count()
            .groupBy(col("parent").alias("signature"))
        )
        pair_counts = pair_counts.agg(expr("sum(pow(count, 2))").alias("remaining"))
        refined_keys_df = materialize(
            pair_counts.join(hot_keys_df, keys)
            .filter("2 * remaining < pairs")
            .select(keys)
        )
        release(hot_keys_df)
        finalized_dfs.append(
            skew_join(signatures_df, refined_keys_df, keys, "left_anti")
        )
        extended_df = skew_join(
            extended_df, refined_keys_df.toDF("parent"), ["parent"], "left_semi"
        )
        signatures_df = extended_df.drop("parent")


def _generate_candidate_pairs(items_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a signature and may meet the threshold, the smaller as `a`."""
    num, denom = threshold.as_integer_ratio()
    signatures_df = _refine_hot_signatures(
        _compute_signatures(items_df, threshold), items_df, threshold
    )
    signatures_df = signatures_df.select(*_SET_COLS, "signature", "reach")
    # Similar sets overlap by at least num / (num + denom) of their summed sizes.
    smaller_df = signatures_df.filter(f"reach * {num + denom} >= 2 * size * {num}")
    bitmap_bound = "(size_a + size_b - bit_count(bitmap_a ^ bitmap_b)) div 2"
    max_overlap = f"least(size_a, reach_a, reach_b, {bitmap_bound})"
    return materialize(
        pair_join(
            signatures_df.toDF("set_b", "size_b", "bitmap_b", "signature", "reach_b"),
            smaller_df.toDF("set_a", "size_a", "bitmap_a", "signature", "reach_a"),
            ["signature"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(f"{max_overlap} * {num + denom} >= (size_a + size_b) * {num}")
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _count_shared_items(
    pairs_df: DataFrame, items_df: DataFrame, threshold: Fraction, part_size: int
) -> DataFrame:
    """Add the intersection size as `shared`, computed per part so no array holds a whole large set."""
    parts_df = (
        _group_items_by_part(items_df, threshold, part_size)
        .agg(collect_list("item"))
        .drop("size", "bitmap")
    )
    joined_df = pair_parts_df = pairs_df.withColumn(
        "depth", expr(_depth("size_b", part_size))
    ).withColumn("part", expr("explode(sequence(0, shiftleft(1, depth) - 1))"))
    for side in ("a", "b"):
        keys = [f"set_{side}", "depth", "part"]
        joined_df = skew_join(
            joined_df, parts_df.toDF(*keys, f"items_{side}"), keys, like=pair_parts_df
        )
    overlap = F.sum(size(array_intersect("items_a", "items_b")))
    return joined_df.groupBy(*pairs_df.columns).agg(overlap.alias("shared"))


def similar_sets(
    rows: DataFrame,
    owner_col: str,
    item_col: str,
    threshold: float,
    min_size: int = 1,
    part_size: int = 4096,
) -> DataFrame:
    """Find all pairs of owners whose item sets have a Jaccard similarity of at least `threshold`.

    Returns one row per pair, with `owner_a` < `owner_b`, the `shared` item count and the `similarity`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    members_df = materialize(
        rows.select(owner_col, item_col).toDF("owner", "item").dropna().distinct()
    )
    fingerprints_df = materialize(_compute_fingerprints(members_df, min_size))
    items_df = _rank_items_by_rarity(members_df, fingerprints_df)

    similar_df = (
        _count_shared_items(
            _generate_candidate_pairs(items_df, threshold_ratio),
            items_df,
            threshold_ratio,
            part_size,
        )
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )
    identical_df = (
        fingerprints_df.groupBy("set_id", "size")
        .count()
        .filter("count > 1")
        .selectExpr(
            "set_id AS set_a", "set_id AS set_b", "size AS shared", "1D AS similarity"
        )
    )
    pairs_df = similar_df.unionByName(identical_df)
    owners_df = fingerprints_df.select("owner", "set_id")
    for owner_alias, key in (("first", "set_a"), ("second", "set_b")):
        pairs_df = pair_join(
            materialize(pairs_df), owners_df.toDF(owner_alias, key), [key]
        )
    return pairs_df.filter("set_a != set_b OR first < second").selectExpr(
        "least(first, second) AS owner_a",
        "greatest(first, second) AS owner_b",
        "shared",
        "similarity",
    )
