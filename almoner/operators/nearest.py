"""Exact nearest-neighbour searches within a radius, using equi-joins instead of cross joins."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.geo import EARTH_RADIUS_KM, distance_km
from almoner.operators.joins import lookup


def nearest_spelling(
    input_df: DataFrame,
    reference_df: DataFrame,
    text_col: str,
    id_col: str,
    max_edits: int,
) -> DataFrame:
    """Fuzzy-match each distinct `text_col` value to its closest references within `max_edits`.

    Returns `text_col`, the Levenshtein ``distance``, the number of ``candidates`` at that distance,
    their minimum `id_col`, and whether they all share that id (``unanimous``). Null and empty
    strings never match.

    Each reference string is split into ``max_edits + 1`` segments. At least one must remain
    unedited and near its original offset, so joining on segments has no false negatives
    (Li et al., "Pass-Join", VLDB 2011).
    """
    segment_ids = range(max_edits + 1)

    def build_segment_hash(column: str, length: str, i: int, shift: int = 0) -> str:
        start, end = (
            f"(({length}) * {bound} div {len(segment_ids)})" for bound in (i, i + 1)
        )
        substring = f"substr({column}, {start} + {shift + 1}, {end} - {start})"
        return f"xxhash64({length}, {i}, {substring})"

    index_keys = [
        build_segment_hash("_listed", "length(_listed)", i) for i in segment_ids
    ]
    probe_keys = [
        build_segment_hash(text_col, f"length({text_col}) - ({length_diff})", i, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for i in segment_ids
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= max_edits - i
    ]
    min_id = F.expr(f"min({id_col}) AS {id_col}")
    index_df = (
        reference_df.where(f"{text_col} <> ''")
        .groupBy(F.expr(f"{text_col} AS _listed"))
        .agg(
            min_id,
            F.expr(f"max({id_col}) AS _greatest"),
            F.expr("count(*) AS candidates"),
        )
        .selectExpr("*", f"explode(array({', '.join(index_keys)})) AS _segment")
    )
    probe_df = (
        input_df.select(text_col)
        .distinct()
        .where(f"{text_col} <> ''")
        .selectExpr(
            text_col,
            f"explode(array_distinct(array({', '.join(probe_keys)}))) AS _segment",
        )
    )
    matches_df = (
        lookup(probe_df, index_df, "_segment", "inner", spread_by=text_col)
        .drop("_segment")
        .withColumn("distance", F.levenshtein(text_col, "_listed", max_edits))
        .where("distance >= 0")
        .distinct()
    )
    return (
        matches_df.groupBy(text_col, "distance")
        .agg(
            min_id,
            F.expr("sum(candidates) AS candidates"),
            F.expr("max(_greatest) _greatest"),
        )
        .withColumn("unanimous", F.expr(f"{id_col} = _greatest"))
        .groupBy(text_col)
        .agg(
            F.expr(f"min(struct(distance, {id_col}, candidates, unanimous)) AS closest")
        )
        .select(text_col, "closest.*")
    )


def nearest_site(
    points_df: DataFrame, sites_df: DataFrame, id_col: str, radius_km: float
) -> DataFrame:
    """Add the `id_col` and ``distance_km`` of each point's nearest site within `radius_km`.

    Both DataFrames must have valid ``lat`` and ``lon``, and the first column of `points_df` must
    identify a point. Ties are broken by the smallest site id. The join key is a cell in a 3D
    Cartesian grid which, unlike a lat/lon grid, has no discontinuity at the antimeridian or poles.
    """
    cell_size = 2.001 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    axes = {
        "x": "cos(radians(lat)) * cos(radians(lon))",
        "y": "cos(radians(lat)) * sin(radians(lon))",
        "z": "sin(radians(lat))",
    }
    cell_exprs = {
        axis: f"floor({coord} / {cell_size!r}D)" for axis, coord in axes.items()
    }

    site_cells_df = sites_df.groupBy("lat", "lon").agg(
        F.expr(f"min({id_col}) AS {id_col}")
    )
    for axis in axes:
        site_cells_df = site_cells_df.selectExpr(
            "*", f"explode(array(-1, 0, 1)) AS d{axis}"
        )
    neighbour_sql = ", ".join(f"{cell_exprs[axis]} + d{axis}" for axis in axes)
    site_cells_df = site_cells_df.selectExpr(
        f"xxhash64({neighbour_sql}) AS _cube",
        id_col,
        "lat AS site_lat",
        "lon AS site_lon",
    )

    point_cells_df = points_df.selectExpr(
        "*", f"xxhash64({', '.join(cell_exprs.values())}) AS _cube"
    )
    nearest_sql = (
        f"min(struct(distance_km, {id_col})) FILTER (WHERE distance_km <= {radius_km})"
    )
    return (
        lookup(point_cells_df, site_cells_df, "_cube", spread_by=points_df.columns[0])
        .withColumn("distance_km", distance_km("lat", "lon", "site_lat", "site_lon"))
        .groupBy(*points_df.columns)
        .agg(F.expr(f"{nearest_sql} AS closest"))
        .selectExpr(*points_df.columns, "closest.*")
    )
