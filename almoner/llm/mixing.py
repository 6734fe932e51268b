"""Mix sources according to target weights using balanced sampling.

At a sampling rate of 1.4, every document in a source is included once, plus a second time with
probability 0.4. The cube method samples the extra copies so that the source's word and document
counts both match their expected values, which independent sampling achieves only on average.
"""

from collections.abc import Sequence
from functools import reduce
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import row_key, select_rows_by_key, text_or_empty, words
from almoner.llm.cube import run_flight_phase, run_landing_phase
from almoner.llm.workers import ship_library
from almoner.operators.joins import lookup
from almoner.operators.ordering import with_positions
from almoner.scratch import materialize, materialize_with_metrics

# Approximate number of documents per flight-phase block. Each block leaves a few undecided.
BLOCK_ROWS = 1024
MAX_LANDING_ROWS = 8
# Null is a valid source, so derive a join key that is never null.
_STRATUM = "coalesce(concat('=', source), '') AS stratum"


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from `cycle` (code point order, null last)."""
    sources = with_positions(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", F.lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of `volume` times the corpus word count is split across sources by `weights`. Each
    source is capped at `max_copies` times its word count; the excess is redistributed by weight.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, ``copies`` and ``row_key``. Null and empty texts have size 0,
    null is a valid source, and a source with no words or no positive weight contributes nothing.
    Duplicate rows and rows with a null id are sampled like any others. The result depends only on
    the rows and the seed, not on row order or partitioning.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    doc_sizes = docs.select(
        "doc_id", "source", size, row_key("text", "source"), F.expr(_STRATUM)
    )
    doc_sizes = materialize(doc_sizes)
    targets = _allocate_word_targets(doc_sizes, weights, volume, max_copies)
    rate = "coalesce(try_divide(target, source_size), 0)"
    undecided = lookup(doc_sizes, targets, "stratum", spread_by="row_key").selectExpr(
        "*", f"floor({rate}) AS certain", f"{rate} - floor({rate}) AS chance"
    )
    return _draw_balanced_sample(undecided, seed).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "CAST(certain + chance AS BIGINT) AS copies",
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Return each document, unchanged, as many times as `plan_mix` specifies."""
    plan = plan_mix(docs, weights, volume=volume, max_copies=max_copies, seed=seed)
    return select_rows_by_key(docs, row_key("text", "source"), plan)


def _allocate_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Allocate a target word count to each source by water-filling.

    The level (words per unit of weight) rises until uncapped sources cover the remaining budget.
    """
    source_weights = weights.groupBy(F.expr(_STRATUM)).agg(
        F.max("weight").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        doc_sizes.groupBy("stratum")
        .agg(
            F.expr("sum(size) AS source_size"),
            F.expr(f"ceil(count(*) / {BLOCK_ROWS}) AS blocks"),
        )
        .join(source_weights, "stratum", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))),
        words="coalesce(sum(source_size), 0)",
    )
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, cap)).drop(
                "weight"
            )
        level = (volume * metrics["words"] - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _draw_balanced_sample(undecided: DataFrame, seed: int) -> DataFrame:
    """Draw a balanced sample using the cube method.

    Each round runs the flight phase per block, then regroups the undecided rows into fewer blocks.
    The landing phase runs once a source is down to a single block.
    """
    ship_library(undecided.sparkSession)
    decided = []
    while True:
        bucketed = undecided.withColumn(
            "draw", F.xxhash64("row_key", F.lit([seed, len(decided)]))
        )
        bucketed = bucketed.withColumn("block", F.pmod("draw", "blocks"))
        sampled, metrics = materialize_with_metrics(
            bucketed.groupBy("stratum", "block").applyInArrow(
                _run_block_flight_phase, bucketed.schema
            ),
            undecided="count_if(chance NOT IN (0, 1))",
        )
        decided.append(sampled.where("chance IN (0, 1)"))
        if not metrics["undecided"]:
            return reduce(DataFrame.unionByName, decided)
        n_blocks = F.ceil(F.col("blocks") * MAX_LANDING_ROWS / BLOCK_ROWS)
        undecided = sampled.where("chance NOT IN (0, 1)").withColumn("blocks", n_blocks)


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by([("draw", "ascending"), ("row_key", "ascending")])
    sizes = block["size"].to_pylist()
    rng = Random(block["draw"][0].as_py())
    probabilities = run_flight_phase(
        sizes, block["chance"].to_pylist(), MAX_LANDING_ROWS, rng
    )
    if block["blocks"][0].as_py() == 1:
        probabilities = run_landing_phase(sizes, probabilities)
    index = block.schema.get_field_index("chance")
    return block.set_column(
        index, block.field(index), pa.array(probabilities, pa.float64())
    )
