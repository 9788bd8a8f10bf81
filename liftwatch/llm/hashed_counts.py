"""Count hashed features across a corpus in a fixed-size array."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftwatch.llm.tasks import map_batches, slice_batches
from liftwatch.llm.words import hashes_to_buckets

# The counts take 8 bytes per bucket in every task, so at most 128 MiB.
MAX_BITS = 24
_BUCKETS_PER_STRIPE = 4096
_STRIPE_SCHEMA = "stripe long, type string, counts binary"


def count_hashes(
    docs: DataFrame, hash_fn: Callable[[pa.Array], np.ndarray], bits: int
) -> np.ndarray:
    """Count the feature hashes of all texts in ``2 ** bits`` buckets.

    Each task builds a local array of partial counts. These are summed by stripe (a range of buckets) across
    the cluster, so frequent features cause no skew and only the final array is collected to the driver.
    """
    if not 0 < bits <= MAX_BITS:
        raise ValueError(f"The number of bits must be from 1 to {MAX_BITS}, not {bits}")
    stripe_width = min(_BUCKETS_PER_STRIPE, 1 << bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, hashes_to_buckets(hash_fn(batch["text"]), bits), 1)
        yield from _serialize_stripes(
            {
                idx: stripe
                for idx, stripe in enumerate(counts.reshape(-1, stripe_width))
                if stripe.any()
            }
        )

    partial_counts = map_batches(docs.select("text"), count_partition, _STRIPE_SCHEMA)
    merged_counts = partial_counts.repartition("stripe").mapInArrow(
        lambda batches: _serialize_stripes(_sum_stripes(batches)), _STRIPE_SCHEMA
    )
    totals = np.zeros(1 << bits, np.int64)
    for idx, stripe in _deserialize_stripes(merged_counts.toArrow().to_batches()):
        totals.reshape(-1, stripe_width)[idx] = stripe
    return totals


def _serialize_stripes(stripes: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialize each stripe using the smallest dtype that fits its counts, usually one or two bytes."""
    for stripe_ids in batched(stripes, 64):
        downcast = [
            stripes[idx].astype(np.min_scalar_type(stripes[idx].max()))
            for idx in stripe_ids
        ]
        dtypes, counts = zip(
            *((stripe.dtype.str, stripe.tobytes()) for stripe in downcast)
        )
        yield pa.record_batch({"stripe": stripe_ids, "type": dtypes, "counts": counts})


def _deserialize_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["stripe"], np.frombuffer(row["counts"], row["type"]).astype(
                np.int64
            )


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = defaultdict(int)
    for idx, stripe in _deserialize_stripes(batches):
        totals[idx] += stripe
    return totals
