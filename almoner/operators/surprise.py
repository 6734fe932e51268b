"""Anomaly scoring by value rarity, with frequencies estimated from the input data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from almoner.operators.joins import lookup
from almoner.operators.skew import HotKeys
from almoner.scratch import materialize


def with_anomaly_score(
    df: DataFrame, features: Mapping[str, Sequence[str]], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns with an anomaly ``score`` and its ``main_reason``.

    The first `keep` column must be an id. Each feature is a list of low-cardinality SQL
    expressions: a value followed by its context. A feature's score is its surprisal,
    ``-log2 P(value | context)``, minus the entropy within that context, so a feature with many
    equally likely values contributes nothing. The total score is the sum over all features.
    """
    hashed_df = materialize(
        df.selectExpr(
            *keep,
            *(
                f"{_build_hash_sql(name, exprs[1:])} _context_{name}"
                for name, exprs in features.items()
            ),
            *(
                f"{_build_hash_sql(name, exprs)} _cell_{name}"
                for name, exprs in features.items()
            ),
        )
    )
    stack_args = ", ".join(f"_context_{name}, _cell_{name}" for name in features)
    context_window = "OVER (PARTITION BY context)"
    surprisal_df = materialize(
        hashed_df.selectExpr(f"stack({len(features)}, {stack_args}) AS (context, cell)")
        .groupBy("context", "cell")
        .count()
        .selectExpr("*", f"count / sum(count) {context_window} AS p")
        .selectExpr(
            "cell", f"round(sum(p * log2(p)) {context_window} - log2(p), 6) AS bits"
        )
    )

    output_cols = hashed_df.columns[: len(keep)]
    scored_df = hashed_df
    for name in features:
        join_key = f"_cell_{name}"
        lookup_df = surprisal_df.toDF(join_key, f"_bits_{name}")
        scored_df = lookup(
            scored_df,
            lookup_df,
            join_key,
            spread_by=output_cols[0],
            hot=HotKeys(hashed_df, join_key),
        )
    reasons_sql = ", ".join(
        f"struct(_bits_{name} AS bits, '{name}' AS name)" for name in features
    )
    return scored_df.selectExpr(
        *output_cols,
        f"round({' + '.join(f'_bits_{name}' for name in features)}, 3) AS score",
        f"array_max(array({reasons_sql})).name AS main_reason",
    )


def _build_hash_sql(feature_name: str, expressions: Sequence[str]) -> str:
    """Build SQL that hashes `expressions`, including null flags because xxhash64 skips nulls."""
    hash_args = [
        f"'{feature_name}'",
        *(f"isnull({expr}), {expr}" for expr in expressions),
    ]
    return f"xxhash64({', '.join(hash_args)})"
