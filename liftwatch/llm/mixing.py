"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size word blocks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from liftwatch.llm.apportionment import sainte_lague
from liftwatch.llm.tables import materialize
from liftwatch.llm.tasks import map_slices
from liftwatch.llm.words import count_words
from liftwatch.operators.joins import join_lookup_table
from liftwatch.operators.timeline import Timeline
from liftwatch.sources.storage import releases_work_tables

_SHARD_COLUMNS = ("place", "n_shards", "shard", "shard_blocks", "laps")

Weights = Mapping[str | None, float] | Sequence[float]


@releases_work_tables
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_passes: int = 1,
    block_words: int = 32,
    shard_docs: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document for a mix of ``budget`` times the corpus size.

    ``weights`` maps sources to weights (unlisted sources get 0), or is a sequence cycled over the sources
    in code point order, nulls last. A source is read at most ``max_passes`` times; any shortfall is
    redistributed among the other sources by weight.

    Blocks of ``block_words`` words are allocated by the highest quotient method, first to sources and then
    to each source's shards of about ``shard_docs`` documents. A shard's documents are ordered by a seeded
    hash, and its quota is a contiguous range of blocks that starts at a seeded offset and wraps around. As a
    result, each source is within about one block of its target, at most two documents per shard are partially
    sampled, and large sources are spread across tasks. Sources and shards stay in DataFrames, so their
    number is not limited.

    Returns one row per input row: ``doc_id``, ``source``, ``draw`` (seeded hash), ``size`` (word count) and
    ``taken`` (words sampled); the source's ``source_size``, ``target``, ``place`` (sort position) and
    ``n_shards``; and the ``shard``, with its quota ``shard_blocks`` and wraparound count ``laps``.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled; very long
    texts span many blocks. Duplicate rows and rows with a null id are all counted. Ties between quotients go
    to the earlier source or shard. Other columns are ignored, and empty input produces empty output.
    """
    if budget < 0 or min(max_passes, block_words, shard_docs) < 1:
        raise ValueError(
            "The budget can't be negative, and passes, blocks and shards must be at least 1"
        )
    hashed = docs.select("doc_id", "source", _sampling_hash(seed).alias("draw"), "text")
    schema = hashed.drop("text").withColumn("size", lit(0).cast("long")).schema
    doc_sizes = materialize(
        map_slices(
            hashed,
            schema,
            lambda batch: [*batch.columns[:3], count_words(batch["text"])],
        )
    )
    sharded = _assign_shards(
        doc_sizes,
        _compute_source_quotas(
            doc_sizes, weights, budget, max_passes, block_words, shard_docs
        ),
    )

    offset_window = (
        Window.partitionBy("place", "shard")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_words = greatest("shard_size", lit(1))
    start = (
        pmod(xxhash64(lit(seed), "source", "shard"), ceil(shard_words / block_words))
        * block_words
    )
    stop = start + least(
        col("shard_blocks") * block_words, col("shard_size") * max_passes
    )

    def count_doc_words_before(position: Column) -> Column:
        last_pass_words = least(
            greatest(position % shard_words - col("offset"), lit(0)), "size"
        )
        return (
            call_function("div", position, shard_words) * col("size") + last_pass_words
        )

    return (
        sharded.join(
            _compute_shard_quotas(sharded, max_passes, block_words), ["place", "shard"]
        )
        .withColumn("offset", coalesce(F.sum("size").over(offset_window), lit(0)))
        .withColumn(
            "taken", count_doc_words_before(stop) - count_doc_words_before(start)
        )
        .withColumn("laps", call_function("div", stop, shard_words))
        .select(
            "doc_id",
            "source",
            "draw",
            "size",
            "taken",
            "source_size",
            "target",
            *_SHARD_COLUMNS,
        )
    )


@releases_work_tables
def mix_documents(
    docs: DataFrame, weights: Weights, *, seed: int = 0, **options: float
) -> DataFrame:
    """Sample ``docs`` according to `plan_mix`, emitting each full row as many times as it is sampled.

    Texts are never truncated, so partial samples are rounded to the nearest whole number of copies.

    Every document in a shard is sampled ``laps`` times, except for one contiguous hash range that is
    sampled once more or once less. Each document therefore needs only the bounds of its shard's range,
    and no text is shuffled if the range table is small enough to broadcast.
    """
    plan = plan_mix(docs, weights, seed=seed, **options).filter("size > 0")
    copies_by_hash = plan.groupBy("source", *_SHARD_COLUMNS, "draw").agg(
        F.round(F.sum("taken") / F.sum("size")).alias("copies")
    )
    range_hash, range_copies = (
        when(col("copies") != col("laps"), col(name)) for name in ("draw", "copies")
    )
    range_aggs = (
        F.min(range_hash).alias("first"),
        F.max(range_hash).alias("last"),
        F.max(range_copies).alias("in_arc"),
    )
    ranges = materialize(
        copies_by_hash.groupBy("source", *_SHARD_COLUMNS).agg(*range_aggs)
    )

    non_blank_docs = docs.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    packed = non_blank_docs.select(
        "source", _sampling_hash(seed).alias("draw"), struct("*").alias("row")
    )
    sharded = _assign_shards(
        packed, ranges.select("source", "place", "n_shards").distinct()
    )
    joined = join_lookup_table(
        sharded,
        ranges.drop("source", "n_shards", "shard_blocks"),
        ["place", "shard"],
        "inner",
    )
    n_copies = when(
        col("draw").between(col("first"), col("last")), col("in_arc")
    ).otherwise(col("laps"))
    return joined.select(inline(array_repeat("row", n_copies.cast("int"))))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", col("text").isNull(), "text")


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key so that null sources also match."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("name")


def _assign_shards(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source's columns and assign it a ``shard``."""
    joined = join_lookup_table(
        docs.select("*", _source_join_key()),
        sources.select("*", _source_join_key()).drop("source"),
        ["name"],
        "inner",
    )
    return joined.withColumn("shard", pmod("draw", "n_shards"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's zero-based sort position (``place``) and its ``weight``, scaled losslessly to below 1."""
    raw_weights = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not all(0 <= weight < math.inf for weight in raw_weights):
        raise ValueError("Weights must be finite and not negative")
    _, exponent = math.frexp(max(raw_weights, default=0))
    scaled = [math.ldexp(weight, -exponent) for weight in raw_weights]

    numbered = (
        Timeline.of(sources.withColumn("corpus", lit(0)), ["corpus"], ["source"])
        .numbered("place")
        .rows
    )
    indexed = numbered.withColumn("place", col("place") - 1)
    if not isinstance(weights, Mapping):
        pattern = scaled or [0.0]
        return indexed.withColumn(
            "weight", get(lit(pattern), (col("place") % len(pattern)).cast("int"))
        )
    weight_table = pa.table(
        {
            "source": pa.array(weights, pa.string()),
            "weight": pa.array(scaled, pa.float64()),
        }
    )
    weight_lookup = sources.sparkSession.createDataFrame(weight_table).select(
        _source_join_key(), "weight"
    )
    return (
        join_lookup_table(
            indexed.select("*", _source_join_key()), weight_lookup, ["name"]
        )
        .drop("name")
        .fillna(0, "weight")
    )


def _compute_fill_level(
    sources: DataFrame, budget: float, cap: Column
) -> tuple[float, float]:
    """Return the words per unit of weight for sources below their cap, and the total word count of the mix.

    Each iteration redistributes the shortfall of capped sources. Weights are summed as decimals for determinism.
    """
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * level > cap
        weight = col("weight").cast("decimal(38, 24)")
        sum_cols = (
            "source_size",
            is_capped.cast("long"),
            when(is_capped, cap),
            when(~is_capped, weight),
        )
        corpus_words, n_capped, capped_words, uncapped_weight = (
            total or 0 for total in sources.agg(*map(F.sum, sum_cols)).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return level, budget * corpus_words if uncapped_weight else capped_words
        level = max(
            level, (budget * corpus_words - capped_words) / float(uncapped_weight)
        )
        prev_n_capped = n_capped


def _compute_source_quotas(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_passes: int,
    block_words: int,
    shard_docs: int,
) -> DataFrame:
    source_aggs = F.sum("size").alias("source_size"), ceil(
        count("*") / shard_docs
    ).alias("n_shards")
    sources = materialize(
        _with_source_weights(doc_sizes.groupBy("source").agg(*source_aggs), weights)
    )
    cap = max_passes * col("source_size")
    level, n_words = _compute_fill_level(sources, budget, cap)
    with_targets = sources.withColumn("target", least(col("weight") * level, cap))
    election_cols = {
        "election": col("corpus"),
        "seats": lit(round(n_words / block_words)),
    }
    party_cols = {
        "party": col("place"),
        "votes": col("target"),
        "limit": ceil(cap / block_words),
    }
    quotas = sainte_lague(with_targets.withColumns(election_cols | party_cols))
    return quotas.select(
        "source",
        "place",
        "source_size",
        "target",
        "n_shards",
        col("won").alias("blocks"),
    )


def _compute_shard_quotas(
    sharded: DataFrame, max_passes: int, block_words: int
) -> DataFrame:
    shards = (
        sharded.groupBy("place", "blocks", "shard")
        .agg(F.sum("size"))
        .toDF("election", "seats", "party", "votes")
    )
    quotas = sainte_lague(
        materialize(
            shards.withColumn("limit", ceil(max_passes * col("votes") / block_words))
        )
    )
    return quotas.select("election", "party", "votes", "won").toDF(
        "place", "shard", "shard_size", "shard_blocks"
    )
