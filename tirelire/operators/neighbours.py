"""Nearest collection points, exactly, through blocks of points that lie close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tirelire.context import written_copy

EARTH_METRES = 6_371_000
NEIGHBOURS = 5

# Cells of grid ``g`` are cubes of side ``2 / 2**g`` around a globe of radius 1: 1.5 m wide in the finest grid.
FINEST_GRID = 23
# A cell with more places than this is divided into those of the next grid.
CROWD = 32
# Distances are rounded to metres, so points this much farther may still tie.
TIE = 1.3 / EARTH_METRES

AXES = ("x", "y", "z")
PLACE = ["latitude", "longitude"]
CELL = ["grid", *[f"cell_{c}" for c in AXES]]


def _on_globe() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cell(at: Column, grid: str = "grid") -> Column:
    """The number, along one axis, of the cell that holds ``at``."""
    return F.floor((at + 1) * F.pow(F.lit(2.0), F.col(grid) - 1)).cast("bigint")


def _length(sides: list[Column]) -> Column:
    return F.sqrt(sum(side * side for side in sides))


def _metres() -> Column:
    """Great-circle distance between the point and the place ``near_*``, in whole metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half("latitude", "near_latitude") + F.cos(F.radians("latitude")) * F.cos(F.radians("near_latitude")) * half(
        "longitude", "near_longitude"
    )
    return F.round(2 * EARTH_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def _blocks(places: DataFrame, enough: int) -> DataFrame:
    """Places by the widest cell around them that is not crowded, with the box they fill.

    ``reach`` is a distance within which each place of the block has ``enough``
    points: the box's diagonal or, for blocks of fewer points, that of the
    crowded cell around the block. Each place has its own, shorter ``reach``
    where the block has ``enough`` places.
    """
    crowd = max(CROWD, enough)
    grids = F.explode(F.sequence(F.lit(0), F.lit(FINEST_GRID))).alias("grid")
    celled = places.select(*PLACE, *AXES, grids).select(*PLACE, "grid", *[_cell(F.col(c)).alias(f"cell_{c}") for c in AXES])
    crowded = written_copy(celled.groupBy(*CELL).count().filter(F.col("count") > crowd).select(*CELL), "crowded-cells")
    divided = celled.join(crowded, CELL, "left_semi").groupBy(*PLACE).agg(F.max("grid").alias("divided"))
    # Sizes are not known before these joins run, so none of their sides may be taken for small.
    own = places.join(divided.hint("merge"), PLACE, "left").withColumn(
        "grid", F.least(F.coalesce(F.col("divided") + 1, F.lit(0)), F.lit(FINEST_GRID))
    )
    blocks = own.groupBy("grid", *[_cell(F.col(c)).alias(f"cell_{c}") for c in AXES]).agg(
        F.collect_list(F.struct(*PLACE, *AXES, "ids")).alias("places"),
        F.sum(F.size("ids")).alias("n"),
        *[f(c).alias(f"{name}_{c}") for c in AXES for name, f in (("low", F.min), ("high", F.max))],
    )
    around = F.when(F.col("grid") > 0, 4 * 3**0.5 / F.pow(F.lit(2.0), "grid")).otherwise(3.0)
    diagonal = _length([F.col(f"high_{c}") - F.col(f"low_{c}") for c in AXES])
    apart = lambda p: F.array_sort(F.transform("places", lambda q: _length([p[c] - q[c] for c in AXES])))
    return blocks.select(
        F.struct(*CELL).alias("block"), "grid", "n", *[f"{name}_{c}" for c in AXES for name in ("low", "high")],
        F.when(F.col("n") >= enough, diagonal).otherwise(around).alias("reach"),
        F.transform("places", lambda p: p.withField("reach", F.get(apart(p), F.lit(enough - 1)))).alias("places"),
    )


def _blocks_in_reach(blocks: DataFrame, enough: int) -> DataFrame:
    """``(block, reach, other, other_*)``: the blocks that may hold nearest points of each block.

    A block looks at the few cells about twice as wide as its reach, for the
    blocks in them, and at the wider cells around those, for blocks as wide.
    """
    box = [f"{name}_{c}" for c in AXES for name in ("low", "high")]
    reach = F.col("reach") + TIE
    widest = F.greatest(F.least(F.floor(-F.log2(reach)), F.lit(FINEST_GRID)), F.lit(0)).cast("int")
    asking = blocks.select("block", *box, "reach", widest.alias("last")).withColumn(
        "grid", F.explode(F.sequence(F.lit(0), F.col("last")))
    )
    for c in AXES:
        cells = F.sequence(_cell(F.col(f"low_{c}") - reach), _cell(F.col(f"high_{c}") + reach))
        asking = asking.withColumn(f"cell_{c}", F.explode(cells))
    asking = asking.withColumn("inside", F.col("grid") == F.col("last")).drop("last")

    held = blocks.select(
        F.col("block").alias("other"), F.col("n").alias("other_n"), *[F.col(b).alias(f"other_{b}") for b in box],
        F.explode(F.sequence(F.lit(0), F.col("grid"))).alias("grid"),
    )
    whole = F.when(F.col("grid") == F.col("other.grid"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    held = held.select("*", *[_cell(F.col(f"other_low_{c}")).alias(f"cell_{c}") for c in AXES], F.explode(whole).alias("inside"))

    gap = _length([F.greatest(F.col(f"other_low_{c}") - F.col(f"high_{c}"), F.col(f"low_{c}") - F.col(f"other_high_{c}"), F.lit(0.0)) for c in AXES])
    span = _length([F.greatest(F.col(f"other_high_{c}") - F.col(f"low_{c}"), F.col(f"high_{c}") - F.col(f"other_low_{c}")) for c in AXES])
    pairs = asking.join(held.hint("merge"), ["inside", *CELL]).withColumn("gap", gap).filter(F.col("gap") <= reach)
    # A block with enough points shortens the reach to its far side.
    shorter = F.min(F.when(F.col("other_n") >= enough, span)).over(Window.partitionBy("block"))
    return pairs.withColumn("reach", F.least("reach", shorter)).filter(F.col("gap") <= reach).select(
        "block", "reach", "other", *[f"other_{b}" for b in box]
    )


def nearby_points(pq: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(point_quete_id, position, near_point_id, distance_m)``: the nearest other points of each point.

    Points at one place share their neighbours, so places are compared, each
    with the smallest ids there. Places are grouped into blocks of a few dozen,
    small where points are dense. A place is compared with the blocks that its
    reach touches, a distance known to hold enough points; so the work for a
    place does not grow with the table, nor with a dense area beside it. On the
    globe, the 180th meridian is no border.
    """
    enough = neighbours + 1  # a point is among the nearest to its own place
    used = pq.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select("id", *PLACE)
    first = F.row_number().over(Window.partitionBy(*PLACE).orderBy("id"))
    listed = used.withColumn("n", first).filter(F.col("n") <= enough)
    places = written_copy(
        listed.groupBy(*PLACE).agg(F.collect_list("id").alias("ids")).select(*PLACE, "ids", *_on_globe()), "places"
    )
    blocks = written_copy(_blocks(places, enough), "blocks")

    touched = _blocks_in_reach(blocks, enough).join(blocks.select("block", "places").hint("merge"), "block")
    asking = touched.withColumn("p", F.explode("places")).select(
        "other", *[f"other_{name}_{c}" for c in AXES for name in ("low", "high")], *[f"p.{c}" for c in (*PLACE, *AXES)],
        (F.least("reach", "p.reach") + TIE).alias("reach"),
    )
    gap = _length([F.greatest(F.col(f"other_low_{c}") - F.col(c), F.col(c) - F.col(f"other_high_{c}"), F.lit(0.0)) for c in AXES])
    asking = asking.filter(gap <= F.col("reach")).select("other", *PLACE, *AXES, "reach")
    near = blocks.select(F.col("block").alias("other"), F.col("places").alias("near"))
    chord = _length([F.col(c) - F.col(f"near.{c}") for c in AXES])
    found = asking.join(near.hint("merge"), "other").withColumn("near", F.explode("near")).filter(chord <= F.col("reach")).select(
        *PLACE, *[F.col(f"near.{c}").alias(f"near_{c}") for c in PLACE], F.explode("near.ids").alias("near_point_id")
    ).select(*PLACE, _metres().alias("distance_m"), "near_point_id")
    nearest = Window.partitionBy(*PLACE).orderBy("distance_m", "near_point_id")
    ranked = found.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= enough)
    lists = written_copy(ranked.groupBy(*PLACE).agg(
        F.sort_array(F.collect_list(F.struct("distance_m", "near_point_id"))).alias("near")
    ), "nearest-places")
    others = F.slice(F.filter("near", lambda p: p["near_point_id"] != F.col("id")), 1, neighbours)
    return used.join(lists, PLACE).select(F.col("id").alias("point_quete_id"), F.posexplode(others).alias("place", "p")).select(
        "point_quete_id", (F.col("place") + 1).alias("position"), "p.near_point_id", "p.distance_m"
    )
