"""Exact geospatial nearest-neighbour search with no distance limit and no cross join.

Targets are indexed in a hierarchy of cubic cells, each with the bounding box of its members. Each
query point descends the hierarchy and prunes cells that cannot contain its nearest target: those
whose minimum distance exceeds another cell's maximum distance. In both dense and sparse areas,
exact distances are computed only for the members of a few small cells.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    hypot,
    lit,
    sequence,
    struct,
    xxhash64,
)

from cellwake.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from cellwake.operators.ranking import first_match_per_key
from cellwake.operators.skew import fits_broadcast, lookup_join
from cellwake.workspace import materialize

_AXES = ("x", "y", "z")
_ROOT_CELL_KM = 16384
_CELLS_PER_EDGE = 8
_MAX_LEVEL = 11
_TARGETS_PER_CELL = 64
# Distances can tie after rounding to metres, so cells just beyond the bound must not be pruned.
_TOLERANCE_KM = 0.002


def find_nearest_neighbours(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each query point's ``nearest_id`` and great-circle ``distance_m``, in whole metres.

    Both inputs have a unique ``id`` and a ``position``. Ties go to the smallest id. The result is
    empty if there are no targets.
    """
    points = materialize(
        _add_cartesian_coordinates(first_match_per_key(targets, ["position"], ["id"]))
    )
    cells = materialize(_build_cell_hierarchy(points))
    max_overfull_level = (
        cells.where(col("members") > _TARGETS_PER_CELL).agg(F.max("level")).first()[0]
    )
    depth = min((max_overfull_level or 0) + 1, _MAX_LEVEL)

    frontier = _add_cartesian_coordinates(queries).withColumn("cell", _cell_id(0))
    for level in range(1, depth + 1):
        frontier = _descend(frontier, cells.where(col("level") == level))
        if not fits_broadcast(cells):
            frontier = materialize(frontier)

    members = points.select(_cell_id(depth), "id", "position").toDF(
        "cell", "nearest_id", "there"
    )
    distance_m = F.round(1000 * great_circle_km(col("position"), col("there"))).cast(
        "long"
    )
    return (
        lookup_join(frontier, members, ["cell"], "inner")
        .groupBy("id")
        .agg(F.min(struct(distance_m.alias("distance_m"), "nearest_id")).alias("best"))
        .select("id", "best.nearest_id", "best.distance_m")
    )


def _add_cartesian_coordinates(points: DataFrame) -> DataFrame:
    coordinates = dict(zip(_AXES, cartesian_km(col("position"))))
    return points.select("id", "position").withColumns(coordinates)


def _cell_id(level: Column | int) -> Column:
    edge_km = _ROOT_CELL_KM / F.pow(lit(_CELLS_PER_EDGE), level)
    return xxhash64(*(floor((col(axis) + EARTH_RADIUS_KM) / edge_km) for axis in _AXES))


def _build_cell_hierarchy(points: DataFrame) -> DataFrame:
    """List each ``level``'s non-empty ``child`` cells with their parent ``cell`` and bounds."""
    level = col("level")
    return (
        points.withColumn("level", explode(sequence(lit(1), lit(_MAX_LEVEL))))
        .groupBy(
            level, _cell_id(level - 1).alias("cell"), _cell_id(level).alias("child")
        )
        .agg(
            count("*").alias("members"),
            *(F.min(axis).alias(f"{axis}_low") for axis in _AXES),
            *(F.max(axis).alias(f"{axis}_high") for axis in _AXES),
        )
    )


def _descend(frontier: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each query point's cells into their children and prune them by distance bound."""
    min_distance = _length(
        f"greatest({axis}_low - {axis}, {axis} - {axis}_high, 0)" for axis in _AXES
    )
    max_distance = _length(
        f"greatest({axis} - {axis}_low, {axis}_high - {axis})" for axis in _AXES
    )
    return (
        lookup_join(frontier, children, ["cell"], "inner")
        .withColumn("bound", F.min(max_distance).over(Window.partitionBy("id")))
        .where(min_distance <= col("bound") + _TOLERANCE_KM)
        .select("id", "position", *_AXES, col("child").alias("cell"))
    )


def _length(components: Iterable[str]) -> Column:
    return reduce(hypot, map(expr, components))
