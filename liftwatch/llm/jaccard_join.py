"""An exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. Hashed shingle counts define a global rarest-first token order and estimate the cost of each prefix token.
2. Each document gets a prefix length, which determines how many prefix tokens a candidate must share.
   Documents with identical sets form an equivalence class, represented by its smallest document id.
3. Rare prefix tokens generate candidate pairs. Pairs with enough matching tokens are verified.
4. Frequent prefix tokens generate no pairs. Their documents form *candidate groups* around a centre document.
   Members linked to the centre are already connected; the rest are compared with the whole group in
   bounded-size tiles (pairs of blocks), using the same match count filter and the same verification.
5. Connected components are computed over the links from both paths.

A full token set is shuffled to a pair or tile only if compact sketches haven't pruned all its candidates there.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from liftwatch.llm.components import connected_components, local_connected_components
from liftwatch.llm.hashed_counts import count_hashes
from liftwatch.llm.key_filter import bloom_filtered_join
from liftwatch.llm.parity_sketch import (
    difference_lower_bound,
    difference_lower_bounds,
    sketch_of,
)
from liftwatch.llm.shingles import Shingler, intersection_sizes, hash_shingles
from liftwatch.llm.tables import materialize
from liftwatch.llm.tasks import Shared, map_slices
from liftwatch.llm.words import to_list, counts_to_offsets
from liftwatch.operators.joins import join_lookup_table, salted_join
from liftwatch.sources.storage import releases_work_tables

# Approximate maximum number of documents per block of a candidate group, however short they are.
DOCS_PER_BLOCK = 512
# Number of blocks whose sketches form a band. One task prefilters all tiles between two bands.
BLOCKS_PER_BAND = 32


@releases_work_tables
def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    pair_holders: int = 16,
    block_shingles: int = 1 << 18,
    count_bits: int = 22,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Shingles are compared by hash and length.

    Returns, for each input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and, with ``count_links``, ``n_links`` (the number of other rows it links to). Counting links
    requires comparing all near-duplicates pairwise; without it, a group of them takes linear work.

    The other options only affect performance: tokens in at most ``pair_holders`` prefixes generate pairs, a tile
    compares two blocks of about ``block_shingles`` shingles, and shingles are counted in ``2 ** count_bits`` buckets.

    The threshold is inclusive, and texts are never truncated. Null texts and texts without words have
    no links. Rows with a null id have no links either, and their component is null. Repeated rows
    count as duplicates of each other; different texts must have different ids. Other columns are
    ignored, and empty input gives empty output.
    """
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_jaccard <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    counts = count_hashes(
        texts, lambda batch: hash_shingles(batch, shingle_words)[0], count_bits
    )
    shingler = Shared(
        docs.sparkSession, Shingler.from_counts(counts, shingle_words, min_jaccard)
    )

    prefixes = materialize(_compute_prefixes(texts, shingler))
    by_digest = prefixes.filter("digest IS NOT NULL").groupBy(
        "digest", "size", "matches", "least_matches", "prefix"
    )
    classes = materialize(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("count"))
    )
    postings = materialize(_shared_postings(classes))
    groups = materialize(
        _assign_candidate_groups(postings.filter(col("holders") > pair_holders))
    )
    members = groups.select(explode("centres").alias("centre"), "doc_id")
    pairs = _generate_candidate_pairs(
        postings.filter(col("holders") <= pair_holders), groups, min_jaccard
    )
    pairs = materialize(
        pairs if count_links else pairs.union(members.filter("centre <> doc_id"))
    )

    candidate_ids = pairs.select(
        explode(F.array("one", "other")).alias("doc_id")
    ).union(members.select("doc_id"))
    token_sets = materialize(
        _build_token_sets(
            texts,
            classes.join(candidate_ids.distinct(), "doc_id", "left_semi"),
            shingler,
        )
    )
    links = materialize(
        _verify_pairs(
            materialize(_prefilter_pairs(pairs, token_sets, min_jaccard)),
            token_sets,
            min_jaccard,
        )
    )
    members = (
        members.withColumn("is_settled", lit(False))
        if count_links
        else _mark_resolved_members(members, links)
    )
    tile_links = materialize(
        _compare_groups(
            _prefilter_groups(members, token_sets, min_jaccard, block_shingles),
            token_sets,
            groups,
            shingler,
        )
    )

    edges = links.select("one", "other").union(
        tile_links.select("root", "doc_id").filter("root <> doc_id")
    )
    components = classes.select("digest", "doc_id", "count").join(
        connected_components(edges), "doc_id", "left"
    )
    components = components.withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    if count_links:
        components = components.join(
            _count_class_links(links, tile_links), "doc_id", "left"
        )
    return _expand_to_documents(
        prefixes, classes, components.drop("doc_id"), count_links
    )


@releases_work_tables
def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the smallest id in each of the `jaccard_components`, preserving all columns.

    Texts without words and rows with a null id have no links, so they are kept. So are repeats of a kept row.
    """
    components = jaccard_components(docs, count_links=False, **options)
    duplicate_ids = materialize(
        components.filter("component_id <> doc_id").select("doc_id").distinct()
    )
    packed = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return bloom_filtered_join(packed, duplicate_ids, "doc_id", "left_anti").select(
        "row.*"
    )


def _compute_prefixes(texts: DataFrame, shingler: Shared) -> DataFrame:
    """Compute each document's prefix, required ``matches`` and ``least_matches`` (the minimum for any candidate)."""

    def compute_batch_prefixes(batch: pa.RecordBatch) -> list:
        local_shingler: Shingler = shingler.value
        token_sets = local_shingler.sets(batch["text"])
        sizes = [len(tokens) for tokens in token_sets]
        prefixes, matches = zip(*map(local_shingler.prefix, token_sets))
        id_mask = to_list(batch["doc_id"].is_valid())
        digests = [
            xxhash.xxh3_128_digest(tokens) if len(tokens) and has_id else None
            for tokens, has_id in zip(token_sets, id_mask)
        ]
        min_matches = [
            local_shingler.fewest_matches(local_shingler.overlap(size))
            for size in sizes
        ]
        return [
            batch["doc_id"],
            sizes,
            digests,
            matches,
            min_matches,
            _to_list_array(prefixes),
        ]

    schema = "doc_id long, size long, digest binary, matches int, least_matches int, prefix array<long>"
    return map_slices(texts, schema, compute_batch_prefixes)


def _shared_postings(classes: DataFrame) -> DataFrame:
    """Return one posting per class and prefix token, for tokens that occur in more than one class's prefix."""
    postings = classes.select(explode("prefix").alias("token"), "doc_id")
    counts = materialize(postings.groupBy("token").count().filter(col("count") > 1))
    shared = salted_join(
        postings, counts.withColumnRenamed("count", "holders"), ["token"], counts=counts
    )
    metadata = classes.select(
        "doc_id", "size", "matches", "least_matches", F.size("prefix").alias("length")
    )
    return shared.join(metadata, "doc_id")


def _assign_candidate_groups(frequent_postings: DataFrame) -> DataFrame:
    """Return each document's number of frequent prefix tokens and the ``centres`` of its candidate groups.

    A document with fewer frequent tokens than any candidate requires must share a rare token with each match,
    so it gets no group. A token's centre is the document in its posting list with the highest fraction of frequent
    tokens. Near-duplicates therefore fall into very few groups, centred on the most representative document.
    """
    frequent_postings = materialize(
        frequent_postings.withColumn(
            "n_common", count("*").over(Window.partitionBy("doc_id"))
        )
    )
    eligible = frequent_postings.filter("n_common >= least_matches")
    centre_id = max_by(
        "doc_id", struct(col("n_common") / col("length"), bitwise_not("doc_id"))
    )
    centres = eligible.groupBy("token").agg(centre_id.alias("centre"))
    assigned = salted_join(
        eligible.select("token", "doc_id", "n_common"), centres, ["token"]
    )
    all_postings = assigned.unionByName(
        frequent_postings.filter("n_common < least_matches"), allowMissingColumns=True
    )
    return all_postings.groupBy("doc_id", "n_common").agg(
        collect_set("centre").alias("centres")
    )


def _generate_candidate_pairs(
    rare_postings: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that pass the size filter, may have enough prefix matches and share no candidate group.

    Near-duplicates share hundreds of tokens, so identical posting lists are aggregated before generating pairs.
    """
    posting_list = sort_array(collect_list(struct("doc_id", "size", "matches")))
    list_counts = (
        rare_postings.groupBy("token")
        .agg(posting_list.alias("holders"))
        .groupBy("holders")
        .count()
    )
    exploded = list_counts.select(
        "holders", "count", posexplode("holders").alias("at", "a")
    )
    pairs = exploded.select(
        "a",
        "count",
        explode(F.slice("holders", col("at") + 2, F.size("holders"))).alias("b"),
    )
    size_filtered = pairs.filter(
        _meets_threshold(
            least("a.size", "b.size"), greatest("a.size", "b.size"), threshold
        )
    )
    required_matches = least("a.matches", "b.matches").alias("asked")
    by_pair = size_filtered.groupBy(
        col("a.doc_id").alias("one"), col("b.doc_id").alias("other"), required_matches
    )
    pair_counts = by_pair.agg(F.sum("count").alias("n_rare"))
    for side in ("one", "other"):
        pair_counts = pair_counts.join(
            groups.toDF(side, f"{side}_common", f"{side}_centres"), side, "left"
        )
    max_matches = col("n_rare") + least(
        zeroifnull("one_common"), zeroifnull("other_common")
    )
    in_same_group = coalesce(arrays_overlap("one_centres", "other_centres"), lit(False))
    return (
        pair_counts.filter((max_matches >= col("asked")) & ~in_same_group)
        .filter("one <> other")
        .select("one", "other")
    )


def _build_token_sets(
    texts: DataFrame, classes: DataFrame, shingler: Shared
) -> DataFrame:
    """Recompute full token sets for the given classes only, since the sets are larger than the texts."""
    candidate_texts = bloom_filtered_join(
        texts,
        materialize(classes.select("doc_id", "digest", "count")),
        "doc_id",
        "inner",
    )

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        token_sets = shingler.value.sets(batch["text"])
        matches_digest = [
            xxhash.xxh3_128_digest(tokens) == digest
            for tokens, digest in zip(token_sets, to_list(batch["digest"]))
        ]
        set_columns = (
            pa.array(map(len, token_sets)),
            _to_list_array(list(map(sketch_of, token_sets))),
            _to_list_array(token_sets),
        )
        return [
            column.filter(matches_digest)
            for column in (batch["doc_id"], batch["count"], *set_columns)
        ]

    schema = (
        "doc_id long, count long, size long, sketch array<long>, tokens array<long>"
    )
    return map_slices(
        candidate_texts.dropDuplicates(["digest", "text"]), schema, tokenize_batch
    )


def _join_pair_sets(
    pairs: DataFrame, token_sets: DataFrame, *columns: str
) -> DataFrame:
    """Join the given token set columns to both sides of each pair. Group centres skew ``one``, so it is salted."""
    left_sets, right_sets = (
        token_sets.select("doc_id", *columns).toDF(
            side, *(f"{side}_{c}" for c in columns)
        )
        for side in ("one", "other")
    )
    return salted_join(
        pairs.join(right_sets, "other"),
        left_sets,
        ["one"],
        counts=pairs.groupBy("one").count(),
    )


def _prefilter_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    min_difference = difference_lower_bound(col("one_sketch"), col("other_sketch"))
    is_candidate = _may_meet_threshold(
        col("one_size") + col("other_size"), min_difference, threshold
    )
    return (
        _join_pair_sets(pairs, token_sets, "size", "sketch")
        .filter(is_candidate)
        .select("one", "other")
    )


def _verify_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    joined = _join_pair_sets(pairs, token_sets, "count", "tokens")
    overlap = F.size(array_intersect("one_tokens", "other_tokens")).cast("long")
    total_size = F.size("one_tokens").cast("long") + F.size("other_tokens")
    return joined.filter(
        _meets_threshold(overlap, total_size, threshold / (1 + threshold))
    ).select("one", "other", "one_count", "other_count")


def _mark_resolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Mark group centres and the members linked to them as resolved (``is_settled``)."""
    linked = links.select(
        col("one").alias("centre"),
        col("other").alias("doc_id"),
        lit(True).alias("is_linked"),
    )
    is_resolved = col("is_linked").isNotNull() | (col("centre") == col("doc_id"))
    return members.join(linked, ["centre", "doc_id"], "left").select(
        "centre", "doc_id", is_resolved.alias("is_settled")
    )


def _prefilter_groups(
    members: DataFrame, token_sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Hash-partition each group into blocks, unresolved first. Each unresolved block forms a tile with every block.

    Returns each member with its ``block``, once per tile (``low``, ``high``) in which it may have a link.
    """
    load = least(
        greatest(col("size") / block_shingles, lit(1 / DOCS_PER_BLOCK)), lit(1)
    )
    members = materialize(
        members.join(token_sets.select("doc_id", load.alias("load")), "doc_id")
    )
    n_unresolved, n_resolved = (
        ceil(F.sum(col("load") * expr(f"int({c})")))
        for c in ("!is_settled", "is_settled")
    )
    block_counts = (
        members.groupBy("centre")
        .agg(n_unresolved.alias("n_open"), n_resolved.alias("n_settled"))
        .filter("n_open > 0")
    )

    doc_hash = xxhash64("doc_id")
    is_resolved = col("is_settled")
    block = when(is_resolved, col("n_open") + pmod(doc_hash, "n_settled")).otherwise(
        pmod(doc_hash, "n_open")
    )
    assigned = (
        join_lookup_table(members, block_counts, ["centre"], "inner")
        .withColumn("block", block)
        .drop("load", "is_settled")
    )
    band = floor(col("block") / BLOCKS_PER_BAND)
    n_unresolved = col("n_open")
    last_block = (
        n_unresolved
        - 1
        + when(band * BLOCKS_PER_BAND < n_unresolved, col("n_settled")).otherwise(0)
    )
    partner_bands = explode(sequence(lit(0), floor(last_block / BLOCKS_PER_BAND)))
    replicated = assigned.join(
        token_sets.select("doc_id", "size", "sketch"), "doc_id"
    ).withColumn("partner", partner_bands)
    band_pairs = replicated.withColumns(
        {"low_band": least(band, "partner"), "high_band": greatest(band, "partner")}
    )
    schema = "centre long, doc_id long, block long, low long, high long"
    by_band_pair = band_pairs.groupBy("centre", "low_band", "high_band")
    return materialize(
        by_band_pair.applyInArrow(
            lambda table: _prefilter_tiles(table, threshold), schema
        )
    )


def _prefilter_tiles(table: pa.Table, threshold: Fraction) -> pa.Table:
    low_band, high_band, n_unresolved = (
        table[name][0].as_py() for name in ("low_band", "high_band", "n_open")
    )
    blocks, sizes, sketches = (
        table[name].to_numpy() for name in ("block", "size", "sketch")
    )
    low_blocks, high_blocks = (
        np.unique(blocks[blocks // BLOCKS_PER_BAND == band])
        for band in (low_band, high_band)
    )
    candidates = [np.zeros((3, 0), np.int64)]
    for low, high in (
        (low, high)
        for low, high in product(low_blocks[low_blocks < n_unresolved], high_blocks)
        if low <= high
    ):
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        total_sizes = np.add.outer(sizes[left], sizes[right])
        size_diffs = np.abs(np.subtract.outer(sizes[left], sizes[right]))
        is_candidate = _may_meet_threshold(
            total_sizes, size_diffs, threshold
        ) & np.not_equal.outer(left, right)
        is_candidate &= _may_meet_threshold(
            total_sizes,
            difference_lower_bounds(sketches[left], sketches[right], is_candidate),
            threshold,
        )
        candidates.append(
            np.broadcast_arrays(
                np.union1d(
                    left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
                ),
                low,
                high,
            )
        )
    row_indices, low_blocks, high_blocks = np.hstack(candidates)
    members = table.select(["centre", "doc_id", "block"]).take(row_indices)
    return members.append_column("low", [low_blocks]).append_column(
        "high", [high_blocks]
    )


def _compare_groups(
    candidates: DataFrame, token_sets: DataFrame, groups: DataFrame, shingler: Shared
) -> DataFrame:
    tiles = candidates.join(groups, "doc_id").join(
        token_sets.select("doc_id", "count", "tokens"), "doc_id"
    )
    schema = "doc_id long, root long, n_links long"
    return tiles.groupBy("centre", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, shingler.value), schema
    )


def _compare_tile(tile: pa.Table, shingler: Shingler) -> pa.Table:
    """Compare the tile's two blocks and return each linked document's local component root and link count."""
    centre, low, high = (tile[name][0].as_py() for name in ("centre", "low", "high"))
    doc_ids = tile["doc_id"].to_numpy()
    class_sizes = tile["count"].to_numpy()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    token_sets = to_list(tile["tokens"])
    prefixes, matches = zip(*map(shingler.prefix, token_sets))
    matches = np.array(matches)
    sizes = np.array([len(tokens) for tokens in token_sets])

    is_candidate = intersection_sizes(prefixes, left, right) >= np.minimum.outer(
        matches[left], matches[right]
    )
    # A pair that shares several groups is compared only in the one with the smallest centre id.
    is_candidate &= (
        intersection_sizes(
            [centres[centres < centre] for centres in to_list(tile["centres"])],
            left,
            right,
        )
        == 0
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[row_mask],
        right[col_mask],
        is_candidate[row_mask][:, col_mask],
    )

    overlap = intersection_sizes(token_sets, left, right)
    is_linked = is_candidate & _meets_threshold(
        overlap, np.add.outer(sizes[left], sizes[right]) - overlap, shingler.threshold
    )
    src, dst = (
        side[indices] for side, indices in zip((left, right), np.nonzero(is_linked))
    )
    linked_ids, roots = local_connected_components(doc_ids[src], doc_ids[dst])
    n_links = np.zeros(len(linked_ids), np.int64)
    for nodes, neighbours in ((src, dst), (dst, src)):
        np.add.at(
            n_links,
            np.searchsorted(linked_ids, doc_ids[nodes]),
            class_sizes[neighbours],
        )
    return pa.table({"doc_id": linked_ids, "root": roots, "n_links": n_links})


def _count_class_links(links: DataFrame, tile_links: DataFrame) -> DataFrame:
    """For each class, count the rows in other classes that it links to."""
    partial_counts = tile_links.select("doc_id", "n_links").union(
        links.select("one", "other_count")
    )
    return (
        partial_counts.union(links.select("other", "one_count"))
        .groupBy("doc_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _expand_to_documents(
    prefixes: DataFrame, classes: DataFrame, components: DataFrame, count_links: bool
) -> DataFrame:
    docs = prefixes.select("doc_id", col("size").alias("n_shingles"), "digest")
    class_members = salted_join(
        docs.filter("digest IS NOT NULL"), components, ["digest"], counts=classes
    )
    singletons = docs.filter("digest IS NULL").withColumns(
        {"component_id": col("doc_id"), "count": lit(1)}
    )
    link_columns = (
        [(zeroifnull("n_links") + col("count") - 1).alias("n_links")]
        if count_links
        else []
    )
    all_docs = class_members.unionByName(singletons, allowMissingColumns=True)
    return all_docs.select("doc_id", "n_shingles", "component_id", *link_columns)


def _meets_threshold(
    numerator: Column | np.ndarray,
    denominator: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _may_meet_threshold(
    total_size: Column | np.ndarray,
    min_difference: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Check if two sets could meet the threshold, given their summed sizes and minimum symmetric difference."""
    return min_difference * (
        threshold.denominator + threshold.numerator
    ) <= total_size * (threshold.denominator - threshold.numerator)


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
