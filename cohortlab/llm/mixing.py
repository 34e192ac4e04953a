"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.columns import named, passthrough_struct, text_size_bytes
from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import measure, shuffle_partitions

_PARTITION_BYTES = 64 << 20
_COPIES_PER_RUN = 256
_ADDED_COLUMNS = ("rate", "n_copies", "copy", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample documents so that each source's expected bytes are proportional to its weight.

    `weights` need not sum to one, and unlisted sources are dropped. By default, a source's weight
    is its byte count to the power 1 / `temperature`. The expected output size is `epochs` times the
    input size. This determines a sampling `rate` per source. Each document's `n_copies` is drawn
    from a Poisson distribution with that mean, and depends only on the rate, the id and the seed.

    Returns the input columns plus `rate`, `n_copies`, `copy` (0-based) and `shuffle_key`, a random
    key by which the rows are globally sorted. Input columns with these four names are replaced.

    A document's size is its UTF-8 byte count plus one, so null and empty texts are sampled too. A
    null source is treated as a separate source. Rows with duplicate ids share a random draw and are
    all counted; rows with a null id are hashed by their text. The result is empty if the input is
    empty or none of its sources has a positive weight.
    """
    values_to_check = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(
        0 <= value < math.inf for value in values_to_check
    ):
        raise ValueError(
            "Temperature must be positive; epochs and weights finite, not negative"
        )
    sampling_key = [named(id_col), F.when(named(id_col).isNull(), named(text_col))]
    hashed_docs = docs.select(
        named(source_col).cast("string").alias("source"),
        text_size_bytes(text_col).alias("size"),
        F.xxhash64(F.lit(seed), *sampling_key).alias("draw"),
        passthrough_struct(docs, *_ADDED_COLUMNS).alias("row"),
    )
    sources = measure(
        hashed_docs.groupBy("source")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("weight", _weight(weights, temperature))
    )
    weight_per_byte = F.col("weight") / F.col("bytes")
    totals = sources.rows.agg(
        F.sum("bytes"), F.sum("weight"), F.max(weight_per_byte)
    ).first()
    total_bytes, total_weight, max_weight_per_byte = (value or 0 for value in totals)
    bytes_per_weight = epochs * total_bytes / total_weight if total_weight else 0.0
    rates = sources.rows.select(
        "source", (weight_per_byte * bytes_per_weight).alias("rate")
    )

    with_counts = join_lookup(
        hashed_docs, sources.bounding(rates), ["source"], spread_by="draw"
    ).withColumn(
        "n_copies", poisson_quantile(_hash_to_uniform(F.col("draw")), F.col("rate"))
    )
    copies = _explode_copies(
        with_counts, max_weight_per_byte * bytes_per_weight
    ).select(
        "row.*", *_ADDED_COLUMNS[:-1], F.xxhash64("draw", "copy").alias("shuffle_key")
    )
    # Keys are uniform, so equal-width range partitions give a global sort without a sampling pass.
    n_partitions = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(epochs * total_bytes / _PARTITION_BYTES),
    )
    partition_id = F.floor(_hash_to_uniform(F.col("shuffle_key")) * n_partitions).cast(
        "int"
    )
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    The PMF is summed from 0. For a large mean, the sum starts about ten standard deviations below
    the mean to avoid underflow, and Stirling's series approximates the first term.
    """
    half_width = 10 * F.sqrt(mean) + 10
    min_k = F.when(mean > 400, F.floor(mean - half_width)).otherwise(0)
    log_pmf = F.when(min_k == 0, -mean).otherwise(
        min_k * (1 + F.log(mean / min_k))
        - mean
        - F.log(2 * math.pi * min_k) / 2
        - 1 / (12 * min_k)
    )

    def build_state(count: Column, pmf: Column, prev_cdf: Column) -> Column:
        return F.struct(
            count.alias("count"), pmf.alias("mass"), prev_cdf.alias("below")
        )

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + acc["mass"]
        increment = (cdf <= probability).cast("long")
        return build_state(acc["count"] + increment, acc["mass"] * mean / (k + 1), cdf)

    initial = build_state(min_k, F.exp(log_pmf), F.lit(0.0))
    return F.aggregate(
        F.sequence(min_k, F.ceil(mean + half_width)), initial, update_state
    )["count"]


def _weight(weights: Mapping[str | None, float] | None, temperature: float) -> Column:
    if weights is None:
        return F.pow("bytes", 1 / temperature)
    pairs = [
        F.lit(x)
        for name, w in weights.items()
        if name is not None
        for x in (name, float(w))
    ]
    mapped_weight = F.create_map(*pairs).cast("map<string, double>")[F.col("source")]
    null_source_weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
    return F.coalesce(mapped_weight, null_source_weight, F.lit(0.0))


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a signed 64-bit hash to [0, 1), preserving order."""
    return F.shiftright(hash_value, 12) / 2.0**52 + 0.5


def _explode_copies(docs: DataFrame, max_rate: float) -> DataFrame:
    """Explode to one row per copy. At high rates, repartition batches of copies to avoid skew."""
    last_copy = F.col("n_copies") - 1
    batch_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_RUN))
    )
    batches = docs.withColumn("run", F.explode(batch_starts))
    if max_rate > _COPIES_PER_RUN:
        batches = batches.repartition(
            shuffle_partitions(docs.sparkSession), "draw", "run"
        )
    batch_end = F.least(last_copy, F.col("run") + _COPIES_PER_RUN - 1)
    return batches.withColumn("copy", F.explode(F.sequence("run", batch_end)))
