"""Exact geospatial k-nearest-neighbour search whose cost scales with point count rather than density.

A join on fixed grid cells would be quadratic in dense areas such as city centres. Instead:

1. group near-identical points into a site, so that they share one search;
2. bound each site's search radius using the adjacent points on a Z-order curve;
3. collect the candidates within that radius from a grid with a similar cell width;
4. for each point, rank its site's candidates by great-circle distance.

Positions are 3D Cartesian coordinates, so the poles and the date line need no special handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.sql import array_sql
from hearthfeed.operators.ranking import top_n_per_key
from hearthfeed.operators.rows import join_without_broadcast
from hearthfeed.operators.timeline import Timeline
from hearthfeed.workspace import materialize

EARTH_RADIUS_M = 6_371_000
# A site is a cube small enough that the distance between any two of its points rounds to 0 metres.
_SITE_SIZE_M = 0.25
# Allows for distance rounding and for the offset between a site's points and its representative point.
_MARGIN_M = 2
_AXES = ("x", "y", "z")


def find_nearest_neighbours(
    points: DataFrame, keys: Sequence[str], k: int, max_distance_m: int
) -> DataFrame:
    """Return each point's `k` nearest neighbours with the same `keys`, ordered by distance in whole metres, then id.

    `points` must have a unique `id`, a `latitude` and a `longitude`, and is scanned twice. The result
    has `id`, `rank`, `distance_m` and the neighbour's full row as the struct `neighbour`.
    """
    positions_df = _with_position(points.withColumn("row", F.struct("*")))
    # Points with identical coordinates always tie on distance, so only the lowest ids can be selected.
    lowest_ids_df = top_n_per_key(
        positions_df, [*keys, "latitude", "longitude"], ["id"], k + 1
    )
    candidates = materialize(
        lowest_ids_df.select(*keys, "id", "row", "position", "site")
    )

    nearby_df = _find_candidates_in_radius(
        _compute_search_radii(candidates, keys, k, max_distance_m),
        candidates,
        keys,
        max_distance_m,
    )
    pairs_df = positions_df.select(*keys, "site", "id", "latitude", "longitude").join(
        nearby_df, [*keys, "site"]
    )
    distances_df = pairs_df.selectExpr(
        "id", "neighbour", f"int(round({_great_circle_sql('neighbour')})) AS distance_m"
    )
    in_range_df = distances_df.filter(
        f"id <> neighbour.id AND distance_m <= {max_distance_m}"
    )
    return top_n_per_key(in_range_df, ["id"], ["distance_m", "neighbour.id"], k)


def _with_position(points: DataFrame) -> DataFrame:
    position_sql = f"""struct(
        {EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude)) AS x,
        {EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude)) AS y,
        {EARTH_RADIUS_M} * sin(radians(latitude)) AS z)"""
    site_sql = ", ".join(
        f"int((position.{axis} + {EARTH_RADIUS_M}) / {_SITE_SIZE_M}D) AS {axis}"
        for axis in _AXES
    )
    return points.withColumn("position", F.expr(position_sql)).withColumn(
        "site", F.expr(f"struct({site_sql})")
    )


def _compute_search_radii(
    candidates: DataFrame, keys: Sequence[str], k: int, max_distance_m: int
) -> DataFrame:
    """Return each site's `centre` and upper bounds on its neighbours' distance (`reach`) and id (`last_id`).

    Any `k` other points give an upper bound on the distance to the nearest `k`, so the bound stays valid
    at chunk boundaries. A site with more than `k` points only needs to search nearby for smaller ids.
    """
    z_order_df = candidates.withColumns(
        {"coarse": F.expr(_z_order_sql(13)), "fine": F.expr(_z_order_sql(0))}
    )
    curve = Timeline.of(z_order_df, keys, ["coarse", "fine", "id"])
    adjacent_positions = F.collect_list("position").over(
        curve.chunk_window.rowsBetween(-k, k)
    )
    distances_sql = f"sort_array(transform(around, other -> {_chord_distance_sql('position', 'other')}))"
    bounds_df = curve.transform(
        lambda df: df.withColumn("around", adjacent_positions)
    ).rows.selectExpr(
        *keys,
        "site",
        "id",
        "position",
        f"least(get({distances_sql}, {k}), {max_distance_m}) AS bound",
    )
    lowest_ids_df = top_n_per_key(bounds_df, [*keys, "site"], ["id"], k + 1)
    sites = lowest_ids_df.groupBy(*keys, "site").agg(
        F.min(F.struct("bound", "position")).alias("best"),
        F.when(F.count("*") > k, F.max("id")).alias("last_id"),
    )
    radius_sql = (
        f"if(last_id IS NULL, best.bound + {_MARGIN_M}, {_MARGIN_M / 2}D) AS reach"
    )
    return sites.selectExpr(
        *keys, "site", "best.position AS centre", radius_sql, "last_id"
    )


def _find_candidates_in_radius(
    sites: DataFrame, candidates: DataFrame, keys: Sequence[str], max_distance_m: int
) -> DataFrame:
    """Return the candidates within each site's radius, using the finest grid with cells at least that wide."""
    num_levels = math.ceil(math.log(max_distance_m + _MARGIN_M + 1, 4))
    widths_sql = array_sql(str(4**level) for level in range(1, num_levels + 1))

    probes_df = sites.withColumn(
        "width", F.expr(f"filter({widths_sql}, width -> width >= reach)[0]")
    )
    for axis in _AXES:
        min_cell, max_cell = (
            f"floor((centre.{axis} {sign} reach) / width)" for sign in "-+"
        )
        probes_df = probes_df.withColumn(
            axis, F.expr(f"explode(sequence({min_cell}, {max_cell}))")
        )
    cells_df = candidates.selectExpr(
        *keys, "row AS neighbour", "position", f"explode({widths_sql}) AS width"
    ).withColumns({axis: F.expr(f"floor(position.{axis} / width)") for axis in _AXES})
    in_radius = f"(last_id IS NULL OR neighbour.id <= last_id) AND {_chord_distance_sql('centre', 'position')} <= reach"
    return (
        join_without_broadcast(probes_df, cells_df, [*keys, "width", *_AXES])
        .filter(in_radius)
        .select(*keys, "site", "neighbour")
    )


def _z_order_sql(shift: int) -> str:
    """Build SQL that interleaves 13 bits of each site coordinate. Parsing binary as octal spaces bits three apart."""
    dilated_coords = (
        f"bigint(conv(bin(shiftright(site.{axis}, {shift}) & {2**13 - 1}), 8, 10))"
        for axis in _AXES
    )
    return " + ".join(
        f"{2**offset} * {bits}" for offset, bits in enumerate(dilated_coords)
    )


def _chord_distance_sql(left: str, right: str) -> str:
    squared_diffs = (
        f"({left}.{axis} - {right}.{axis}) * ({left}.{axis} - {right}.{axis})"
        for axis in _AXES
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def _great_circle_sql(other: str) -> str:
    haversine = f"""pow(sin(radians({other}.latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians({other}.latitude))
        * pow(sin(radians({other}.longitude - longitude) / 2), 2)"""
    return f"2 * {EARTH_RADIUS_M} * asin(sqrt({haversine}))"
