"""Map views: the slots a session's view shows on load and the edges each pan exposes.

A view is a grid of 8 rows and 10 columns of slots, 0.25 degrees apart; rows
add latitude and columns add longitude from the origin (lat0, lng0). A pan
moves the origin by one step: 'left' and 'right' change longitude by -1 and
+1 step, 'up' and 'down' change latitude by -1 and +1 step ('up' lowers
latitude, as the map always did), and the move exposes one new edge:

=========  ==========  ===================
direction  origin      exposed slots
=========  ==========  ===================
left       lng - step  column 0, rows 0..7
right      lng + step  column 9, rows 0..7
up         lat - step  row 0, columns 0..9
down       lat + step  row 7, columns 0..9
=========  ==========  ===================

Positions are whole step counts summed over the moves in ``seq`` order and
multiplied once, so they never accumulate floating-point drift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import EDGE_SPACE
from tessera.operators.copies import drop_copies

ROWS = 8
COLS = 10
STEP = 0.25
DIRECTIONS = ("left", "right", "up", "down")
# Moves per block of the running sum: a session's moves are summed block by
# block, so even a session with a huge share of all moves is split over many
# tasks.
SEQ_BLOCK = 1024


def clean_moves(moves: DataFrame) -> DataFrame:
    """One row per move_id with a known direction, trimmed and lower-cased."""
    direction = F.lower(F.regexp_replace(F.col("direction"), EDGE_SPACE, ""))
    cleaned = moves.select("move_id", "viewport_id", "seq", "moved_at", "received_at",
                           direction.alias("direction"))
    return cleaned.where(F.col("direction").isin(*DIRECTIONS)).distinct()


def distinct_viewports(viewports: DataFrame, columns: list[str]) -> DataFrame:
    """One row per viewport_id with the given columns; repeated session rows are exact copies."""
    return drop_copies(viewports.select(*columns))


def slot_coordinate(origin: Column, slot: Column, step: float) -> Column:
    """Coordinate of a slot: origin + slot * step, in doubles."""
    return origin + slot.cast("double") * F.lit(float(step))


def viewport_requests(viewports: DataFrame, rows: int = ROWS, cols: int = COLS, step: float = STEP) -> DataFrame:
    """Each session's slot coordinates on load: rows x cols per viewport."""
    views = distinct_viewports(viewports, ["viewport_id", "lat0", "lng0"])
    slots = views.select(
        "viewport_id", "lat0", "lng0",
        F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("slot_row")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(cols - 1))).alias("slot_col"))
    return slots.select(
        "viewport_id", "slot_row", "slot_col",
        slot_coordinate(F.col("lat0"), F.col("slot_row"), step).alias("lat"),
        slot_coordinate(F.col("lng0"), F.col("slot_col"), step).alias("lng"))


def _steps(direction: Column) -> tuple[Column, Column]:
    d_lat = F.when(direction == "down", 1).when(direction == "up", -1).otherwise(0)
    d_lng = F.when(direction == "right", 1).when(direction == "left", -1).otherwise(0)
    return d_lat, d_lng


def cumulative_steps(moves: DataFrame) -> DataFrame:
    """Add d_lat and d_lng: the net steps of each session's moves up to and including this one.

    Order is ``seq``, ties broken by ``move_id``. The running sum is split
    into blocks of ``SEQ_BLOCK`` sequence numbers: block totals are summed
    per session over blocks (a short series), and moves are summed within
    their block, so no window partition holds more than one block of one
    session.
    """
    d_lat, d_lng = _steps(F.col("direction"))
    stepped = moves.withColumns({
        "step_lat": d_lat, "step_lng": d_lng,
        "seq_block": F.floor(F.col("seq") / F.lit(SEQ_BLOCK)).cast("bigint"),
    })
    totals = stepped.groupBy("viewport_id", "seq_block").agg(
        F.sum("step_lat").alias("block_lat"), F.sum("step_lng").alias("block_lng"))
    before = Window.partitionBy("viewport_id").orderBy("seq_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "viewport_id", "seq_block",
        F.coalesce(F.sum("block_lat").over(before), F.lit(0)).alias("base_lat"),
        F.coalesce(F.sum("block_lng").over(before), F.lit(0)).alias("base_lng"))
    within = Window.partitionBy("viewport_id", "seq_block").orderBy("seq", "move_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stepped.withColumns({
        "local_lat": F.sum("step_lat").over(within),
        "local_lng": F.sum("step_lng").over(within),
    })
    joined = local.join(offsets, ["viewport_id", "seq_block"])
    return joined.withColumns({
        "d_lat": (F.col("base_lat") + F.col("local_lat")).cast("bigint"),
        "d_lng": (F.col("base_lng") + F.col("local_lng")).cast("bigint"),
    }).drop("step_lat", "step_lng", "seq_block", "local_lat", "local_lng", "base_lat", "base_lng")


def exposed_slots(direction: Column, rows: int = ROWS, cols: int = COLS) -> Column:
    """Array of (slot_row, slot_col) a move exposes, as constant arrays per direction."""
    def slots(cells) -> Column:
        return F.array(*[F.struct(F.lit(r).alias("slot_row"), F.lit(c).alias("slot_col")) for r, c in cells])

    return (F.when(direction == "left", slots([(r, 0) for r in range(rows)]))
            .when(direction == "right", slots([(r, cols - 1) for r in range(rows)]))
            .when(direction == "up", slots([(0, c) for c in range(cols)]))
            .when(direction == "down", slots([(rows - 1, c) for c in range(cols)])))


def pan_requests(viewports: DataFrame, moves: DataFrame, step: float = STEP,
                 rows: int = ROWS, cols: int = COLS) -> DataFrame:
    """The slot coordinates each pan newly exposes, measured from the origin after the move."""
    stepped = cumulative_steps(moves.select("move_id", "viewport_id", "seq", "direction"))
    origins = distinct_viewports(viewports, ["viewport_id", "lat0", "lng0"])
    placed = stepped.join(origins, "viewport_id", "left")
    edges = placed.select("*", F.inline(exposed_slots(F.col("direction"), rows, cols)))
    return edges.select(
        "viewport_id", "move_id", "seq", "slot_row", "slot_col",
        slot_coordinate(F.col("lat0"), F.col("slot_row") + F.col("d_lat"), step).alias("lat"),
        slot_coordinate(F.col("lng0"), F.col("slot_col") + F.col("d_lng"), step).alias("lng"))


def final_viewport_origin(viewports: DataFrame, moves: DataFrame, step: float = STEP) -> DataFrame:
    """Each session's origin after all its pans (map-side-combined net steps)."""
    d_lat, d_lng = _steps(F.col("direction"))
    net = moves.groupBy("viewport_id").agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.sum(d_lat).cast("bigint").alias("d_lat"),
        F.sum(d_lng).cast("bigint").alias("d_lng"))
    views = distinct_viewports(viewports, ["viewport_id", "lat0", "lng0"])
    joined = views.join(net, "viewport_id", "left")
    zero = F.lit(0).cast("bigint")
    n_moves = F.coalesce(F.col("n_moves"), zero)
    dl = F.coalesce(F.col("d_lat"), zero)
    dg = F.coalesce(F.col("d_lng"), zero)
    return joined.select(
        "viewport_id", n_moves.alias("n_moves"), dl.alias("d_lat"), dg.alias("d_lng"),
        (F.col("lat0") + dl.cast("double") * F.lit(float(step))).alias("lat"),
        (F.col("lng0") + dg.cast("double") * F.lit(float(step))).alias("lng"))


def session_summary(viewports: DataFrame, moves: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per session: moves kept and dropped, requests logged and their time span."""
    direction = F.lower(F.regexp_replace(F.col("direction"), EDGE_SPACE, ""))
    per_move = moves.select("move_id", "viewport_id", direction.isin(*DIRECTIONS).alias("kept")) \
        .distinct()
    kept = F.coalesce(F.col("kept"), F.lit(False))
    move_counts = per_move.groupBy("viewport_id").agg(
        F.sum(kept.cast("int")).cast("bigint").alias("n_moves"),
        F.sum((~kept).cast("int")).cast("bigint").alias("n_dropped_moves"))
    per_request = requests.where(F.col("viewport_id").isNotNull()) \
        .select("request_id", "viewport_id", "requested_at").distinct()
    request_counts = per_request.groupBy("viewport_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_request_at"),
        F.max("requested_at").alias("last_request_at"))
    views = distinct_viewports(viewports, ["viewport_id", "opened_at"])
    joined = views.join(move_counts, "viewport_id", "left").join(request_counts, "viewport_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "viewport_id", "opened_at",
        F.coalesce("n_moves", zero).alias("n_moves"),
        F.coalesce("n_dropped_moves", zero).alias("n_dropped_moves"),
        F.coalesce("n_requests", zero).alias("n_requests"),
        "first_request_at", "last_request_at")
