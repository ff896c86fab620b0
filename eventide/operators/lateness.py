"""Event-time windows over sensor readings with a global watermark.

The watermark is global (assigned before keying) and refreshed after every
reading: the watermark a reading meets is the largest event time of all
earlier readings minus the out-of-order bound. A reading is judged by its
window's end, not by its own time:

* ``on_time``: no watermark yet, or watermark < window end;
* ``late_accepted``: window end <= watermark < window end + allowed lateness;
  the reading joins the window and fires it again at once;
* ``too_late``: watermark >= window end + allowed lateness; the reading only
  goes to the side output.

The running maximum behind the watermark is computed blockwise
(``running_aggregate`` without keys), so no step sorts all readings in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.windows import seconds_to_timestamp, window_start_seconds
from eventide.operators.ordered import SeqBlocks, running_aggregate

# Settings of the sensor-minimum job: 15 s out-of-order bound, 15 s windows,
# 60 s allowed lateness.
OUT_OF_ORDER_S = 15
WINDOW_S = 15
ALLOWED_LATENESS_S = 60

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def with_max_before(
    readings: DataFrame, blocks: SeqBlocks, carried_max: int | None = None, materialize: bool | None = None
) -> DataFrame:
    """One row per arrival with ``max_before`` = largest ``ts_s`` of earlier readings.

    Repeated deliveries (equal ``seq``) are dropped in the same shuffle.
    ``max_before`` is null for the first reading. ``carried_max`` is the
    largest time of readings before these (earlier micro-batches of a stream).
    ``materialize=False`` suits inputs that are already a narrow written
    table, which is cheap to read twice.
    """
    result = running_aggregate(
        readings,
        "ts_s",
        keys=[],
        order=["seq"],
        blocks=blocks,
        func="max",
        out="max_before",
        include_current=False,
        distinct_on=["seq"],
        materialize=materialize,
    )
    if carried_max is not None:
        result = result.withColumn("max_before", F.greatest(F.col("max_before"), F.lit(carried_max).cast("bigint")))
    return result


def bounded_watermark(readings: DataFrame, blocks: SeqBlocks, delay_s: int = OUT_OF_ORDER_S) -> DataFrame:
    """Per reading: ``seq, ts_s, wm_ms`` with the watermark ``delay_s`` behind."""
    wm = with_max_before(readings, blocks)
    return wm.select(
        "seq",
        "ts_s",
        F.try_subtract(
            F.try_multiply(F.col("max_before"), F.lit(1000).cast("bigint")),
            F.lit(delay_s * 1000).cast("bigint"),
        ).alias("wm_ms"),
    )


def ascending_watermark(readings: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Watermark for time-ordered input: 1 ms behind the largest earlier time.

    Readings behind the largest earlier time are flagged ``out_of_order`` and
    kept; an equal time is in order.
    """
    wm = with_max_before(readings, blocks)
    return wm.select(
        "seq",
        "ts_s",
        F.try_subtract(
            F.try_multiply(F.col("max_before"), F.lit(1000).cast("bigint")),
            F.lit(1).cast("bigint"),
        ).alias("wm_ms"),
        F.coalesce(F.col("ts_s") < F.col("max_before"), F.lit(False)).alias("out_of_order"),
    )


def _later(seconds: Column, by: int) -> Column:
    """``seconds`` + ``by``, at most the largest BIGINT."""
    return F.coalesce(F.try_add(seconds, F.lit(by).cast("bigint")), F.when(seconds.isNotNull(), F.lit(2**63 - 1)))


def status_of(wm_s: Column, end_s: Column, lateness_s: int) -> Column:
    return (
        F.when(wm_s.isNull() | (wm_s < end_s), F.lit(ON_TIME))
        .when(wm_s < _later(end_s, lateness_s), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )


def reading_status(
    readings: DataFrame,
    blocks: SeqBlocks,
    delay_s: int = OUT_OF_ORDER_S,
    window_s: int = WINDOW_S,
    lateness_s: int = ALLOWED_LATENESS_S,
    carried_max: int | None = None,
    materialize: bool | None = None,
) -> DataFrame:
    """Every reading with its watermark, window and status.

    Columns: ``seq, id, ts_s, num, wm_s, window_start, window_end, status``
    plus ``start_s`` (window start in epoch seconds, kept for grouping).
    """
    return judged(with_max_before(readings, blocks, carried_max, materialize), delay_s, window_s, lateness_s).select(
        "seq",
        "id",
        "ts_s",
        "num",
        "wm_s",
        seconds_to_timestamp(F.col("start_s")).alias("window_start"),
        seconds_to_timestamp(F.try_add(F.col("start_s"), F.lit(window_s).cast("bigint"))).alias("window_end"),
        "status",
        "start_s",
    )


def judged(
    met: DataFrame, delay_s: int = OUT_OF_ORDER_S, window_s: int = WINDOW_S, lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Add ``wm_s``, ``start_s`` and ``status`` to readings with ``max_before``."""
    placed = met.withColumns(
        {
            "wm_s": F.try_subtract(F.col("max_before"), F.lit(delay_s).cast("bigint")),
            "start_s": window_start_seconds(F.col("ts_s"), window_s),
        }
    )
    return placed.withColumn("status", status_of(F.col("wm_s"), _later(F.col("start_s"), window_s), lateness_s))


def plan_lateness(met: DataFrame, delays: Sequence[int], latenesses: Sequence[int], window_s: int = WINDOW_S) -> DataFrame:
    """Counts per status under every pair of watermark delay and allowed lateness.

    One pass over readings with ``max_before``: a window is open to a reading
    while the greatest time before it is below the window's end plus the delay,
    and accepts it while that is below the end plus delay and lateness.
    """
    end_s = _later(window_start_seconds(F.col("ts_s"), window_s), window_s)
    before = F.col("max_before")
    bounds = sorted({d + l for d in delays for l in (0, *latenesses)})
    counts = met.agg(
        F.count(F.lit(1)).alias("all"), *(F.count_if(before.isNull() | (before < _later(end_s, b))).alias(f"within_{b}") for b in bounds)
    )
    pairs = [
        F.struct(
            F.lit(d).alias("delay_s"), F.lit(l).alias("lateness_s"), F.col(f"within_{d}").alias(ON_TIME),
            (F.col(f"within_{d + l}") - F.col(f"within_{d}")).alias(LATE_ACCEPTED), (F.col("all") - F.col(f"within_{d + l}")).alias(TOO_LATE),
        )
        for d in delays for l in latenesses
    ]
    return counts.select(F.inline(F.array(*pairs)))


def _lowest(num: str = "num", seq: str = "seq", ts_s: str = "ts_s") -> Column:
    # Compared field by field: lowest num, then the earlier arrival.
    return F.struct(F.col(num).alias("num"), F.col(seq).alias("seq"), F.col(ts_s).alias("ts_s"))


def _minima_columns(best: str, window_s: int) -> list[Column]:
    return [
        "id",
        seconds_to_timestamp(F.col("start_s")).alias("window_start"),
        seconds_to_timestamp(F.try_add(F.col("start_s"), F.lit(window_s).cast("bigint"))).alias("window_end"),
        F.col(f"{best}.seq").alias("seq"),
        F.col(f"{best}.ts_s").alias("ts_s"),
        F.col(f"{best}.num").alias("num"),
    ]


def lowest_per_window(rows: DataFrame) -> DataFrame:
    """Per ``(id, start_s)``: the row with the lowest ``num``, ties to the smaller ``seq``.

    The minimum of ``struct(num, seq, ts_s)`` compares field by field; the
    aggregate has a map-side partial step. Output column ``best`` is that
    struct.
    """
    return rows.groupBy("id", "start_s").agg(F.min(_lowest()).alias("best"))


def window_minima(readings: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Lowest reading per sensor per window; ties go to the smaller ``seq``.

    A minimum is unaffected by repeated deliveries, so no de-duplication is
    needed: one hash-partitioned aggregate with a map-side partial step.
    Columns: ``id, window_start, window_end, seq, ts_s, num``.
    """
    keyed = readings.withColumn("start_s", window_start_seconds(F.col("ts_s"), window_s))
    return lowest_per_window(keyed).select(*_minima_columns("best", window_s))


def accepted_minima(status: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Final result of each window: the lowest accepted (not too late) reading."""
    accepted = status.where(F.col("status") != TOO_LATE)
    return lowest_per_window(accepted).select(*_minima_columns("best", window_s))


def late_side_output(status: DataFrame) -> DataFrame:
    """Readings whose window had expired when they arrived."""
    return status.where(F.col("status") == TOO_LATE).select("seq", "id", "ts_s", "num", "wm_s")


def firings(status: DataFrame, blocks: SeqBlocks, window_s: int = WINDOW_S) -> DataFrame:
    """Every firing of the per-sensor window minimum.

    A window with on-time readings fires once with their minimum
    (``fired_by`` null). Each accepted late reading fires it again with the
    minimum over the on-time readings and the late readings up to it
    (``fired_by`` = its seq). The watermark never decreases, so a window's
    on-time readings all arrive before its late ones: only late readings need
    a running minimum, which the on-time minimum then joins.

    ``status`` is read more than once and should be a written table.
    """
    columns = _minima_columns("best", window_s)
    on_time = lowest_per_window(status.where(F.col("status") == ON_TIME))
    late = running_aggregate(
        status.where(F.col("status") == LATE_ACCEPTED).select("seq", "id", "start_s", _lowest().alias("_cand")),
        "_cand",
        keys=["id", "start_s"],
        order=["seq"],
        blocks=blocks,
        func="min",
        out="_late",
    )
    # Spark joins only keys that are not null. With the same filter, the first firings share the join's shuffle.
    placed = F.col("id").isNotNull() & F.col("start_s").isNotNull()
    late = late.join(on_time.where(placed), ["id", "start_s"], "left").withColumn("best", F.least("best", "_late"))
    first = on_time.where(placed).unionByName(on_time.where(~placed)).select(*columns[:3], F.lit(None).cast("bigint").alias("fired_by"), *columns[3:])
    return first.unionByName(late.select(*columns[:3], F.col("seq").alias("fired_by"), *columns[3:]))


def repaired_windows(status: DataFrame) -> DataFrame:
    """Per ``(id, start_s)``: too-late readings, the minimum without them (``old_num``) and ``best`` of all."""
    accepted = F.when(F.col("status") != TOO_LATE, F.col("num"))
    return status.groupBy("id", "start_s").agg(
        F.count_if(F.col("status") == TOO_LATE).alias("too_late"), F.min(accepted).alias("old_num"), F.min(_lowest()).alias("best")
    )


def repaired_minima(windows: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Minimum of every window with its too-late readings; other windows keep theirs."""
    return windows.select(*_minima_columns("best", window_s))


def repair_report(windows: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """What the windows with too-late readings held before and after the repair."""
    bounds = _minima_columns("best", window_s)[:3]
    return windows.where("too_late > 0").select(*bounds, "too_late", "old_num", F.col("best.num").alias("new_num"))


def active_spans(status: DataFrame, max_silence: int) -> DataFrame:
    """First and last accepted reading of a sensor in every stretch of ``max_silence`` seconds.

    No two readings of a stretch lie more than ``max_silence`` apart, so
    silences lie between stretches, and a busy sensor is combined map-side.
    """
    whole = F.expr(f"ts_s div {max_silence}L")
    stretch = whole - F.when((F.col("ts_s") < 0) & (F.col("ts_s") % max_silence != 0), 1).otherwise(0)
    accepted = status.where(F.col("status") != TOO_LATE).select("id", "ts_s", stretch.alias("stretch"))
    return accepted.groupBy("id", "stretch").agg(F.min("ts_s").alias("first"), F.max("ts_s").alias("last"))


def silences(spans: DataFrame, max_silence: int) -> DataFrame:
    """``id, from_s, to_s`` of silences over ``max_silence`` seconds; ``to_s`` is null for one that lasts."""
    end = spans.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("id").orderBy("stretch"))
    gaps = spans.select("id", F.col("last").alias("from_s"), following.alias("to_s"))
    # A distance beyond BIGINT is a silence too.
    distance = F.try_subtract(F.coalesce("to_s", F.lit(end).cast("bigint")), "from_s")
    return gaps.where(F.coalesce(distance > max_silence, F.lit(True)))


def lateness_report(status: DataFrame) -> DataFrame:
    """Per sensor: how many readings were on time, late but accepted, too late."""
    return status.groupBy("id").agg(
        F.count_if(F.col("status") == ON_TIME).alias(ON_TIME),
        F.count_if(F.col("status") == LATE_ACCEPTED).alias(LATE_ACCEPTED),
        F.count_if(F.col("status") == TOO_LATE).alias(TOO_LATE),
    )


def window_all(readings: DataFrame, window_s: int = 10) -> DataFrame:
    """All sensors together: readings count and value total per window.

    ``readings`` must hold one row per arrival. The aggregate combines
    map-side, so a busy window is summed in parts before the shuffle.
    """
    keyed = readings.withColumn("start_s", window_start_seconds(F.col("ts_s"), window_s))
    totals = keyed.groupBy("start_s").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("num").cast("bigint")).alias("num_sum")
    )
    return totals.select(
        seconds_to_timestamp(F.col("start_s")).alias("window_start"),
        seconds_to_timestamp(F.try_add(F.col("start_s"), F.lit(window_s).cast("bigint"))).alias("window_end"),
        "readings",
        "num_sum",
    )
