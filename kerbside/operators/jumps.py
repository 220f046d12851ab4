"""Flag physically impossible position jumps.

Each report is compared with an anchor, the last accepted report, so the check appears sequential.
However, after ``MAX_DROPS`` consecutive drops the next report is always accepted, so the anchor is one
of the previous ``MAX_DROPS + 1`` reports. Each report can therefore be encoded as a state *transition*:
a lookup table from the drop count before it to the drop count after it, packed into two bits per entry.
Composing transitions is associative, so a journey of any length can be scanned in parallel blocks.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, expr, lag, struct

from kerbside.functions.geodesy import geodesic_miles
from kerbside.functions.times import hours_between
from kerbside.operators.cleaning import TIME_ORDER, journey_tracks
from kerbside.operators.journeys import PLAUSIBLE_MPH
from kerbside.scale.frames import union_all
from kerbside.scale.grouped import max_group_rows
from kerbside.scale.scratch import materialise
from kerbside.schemas import INT, JOURNEY, schema_of

MAX_DROPS = 3

_DROP_COUNTS = range(MAX_DROPS + 1)
_IDENTITY_TRANSITION = sum(drops << 2 * drops for drops in _DROP_COUNTS)


def filter_position_jumps(
    locations: DataFrame, max_mph: float = PLAUSIBLE_MPH
) -> DataFrame:
    """Classify each cleaned report as ``start``, ``kept``, ``dropped`` or ``restart``.

    A report is kept if the bus could have reached it from the anchor at ``max_mph``.
    """
    tracks = journey_tracks(locations)
    scanned = [_scan_drop_counts(part, tracks.keys, max_mph) for part in tracks.small]
    scanned += [_scan_drop_counts_in_blocks(part, max_mph) for part in tracks.large]
    with_anchor = union_all(
        part.selectExpr("id", JOURNEY, "seq", "drops", "anchors[drops] AS anchor")
        for part in scanned
    )
    verdict = f"""CASE WHEN seq = 1 THEN 'start' WHEN anchor.miles <= anchor.max_miles THEN 'kept'
                       WHEN drops = {MAX_DROPS} THEN 'restart' ELSE 'dropped' END AS verdict"""
    return with_anchor.selectExpr(
        "id", JOURNEY, verdict, "anchor.id AS anchor_id", "anchor.miles AS anchor_miles"
    )


def _scan_drop_counts(
    reports: DataFrame, keys: Sequence[str], max_mph: float
) -> DataFrame:
    composed = _compose_transitions(
        _with_transitions(reports, keys, max_mph), keys, TIME_ORDER, opens="seq = 1"
    )
    return composed.withColumn("drops", expr(_apply_transition("so_far", "0")))


def _scan_drop_counts_in_blocks(reports: DataFrame, max_mph: float) -> DataFrame:
    keys = [JOURNEY, "block"]
    block_size = max(max_group_rows(reports.sparkSession), len(_DROP_COUNTS))
    block_index = f"(seq - 1) DIV {block_size}"
    # Replicate the last reports of each block into the next, whose first reports may need them as anchors.
    with_overlap = reports.selectExpr(
        "*",
        f"explode(sequence({block_index}, (seq + {MAX_DROPS}) DIV {block_size})) AS block",
    )
    transitions = _with_transitions(with_overlap, keys, max_mph).where(
        f"block = {block_index}"
    )
    composed = materialise(
        _compose_transitions(
            transitions, keys, TIME_ORDER, opens=f"(seq - 1) % {block_size} = 0"
        )
    )

    block_transition = _pack_transition(
        [
            _apply_transition("transition", _apply_transition("so_far", str(drops)))
            for drops in _DROP_COUNTS
        ]
    )
    blocks = composed.groupBy(*keys).agg(
        expr(f"max_by({block_transition}, seq) AS transition")
    )
    initial_states = _compose_transitions(
        blocks.repartition(JOURNEY), [JOURNEY], ["block"], opens="block = 0"
    )
    initial_states = initial_states.selectExpr(
        *keys, f"{_apply_transition('so_far', '0')} AS drops_on_entry"
    )
    return composed.join(initial_states, keys).withColumn(
        "drops", expr(_apply_transition("so_far", "drops_on_entry"))
    )


def _with_transitions(
    reports: DataFrame, keys: Sequence[str], max_mph: float
) -> DataFrame:
    """Add each report's candidate ``anchors``, latest first, and its ``transition``. Partitions by ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*TIME_ORDER)
    gps_fix = struct("id", "timestamp", "vehicle_lat", "vehicle_lon")
    lag_columns = {
        f"earlier_{drops}": lag(gps_fix, drops + 1).over(window)
        for drops in _DROP_COUNTS
    }
    anchors = [
        struct(
            col(f"{name}.id"),
            geodesic_miles(
                f"{name}.vehicle_lat",
                f"{name}.vehicle_lon",
                "vehicle_lat",
                "vehicle_lon",
            ).alias("miles"),
            (hours_between(f"{name}.timestamp", "timestamp") * max_mph).alias(
                "max_miles"
            ),
        )
        for name in lag_columns
    ]
    next_states = [
        f"if(seq = 1 OR anchors[{drops}].miles <= anchors[{drops}].max_miles, 0, {drops + 1})"
        for drops in range(MAX_DROPS)
    ]
    with_anchors = reports.withColumns(lag_columns).withColumn(
        "anchors", array(*anchors)
    )
    return with_anchors.selectExpr(
        *keys,
        *TIME_ORDER,
        "seq",
        "anchors",
        f"{_pack_transition([*next_states, '0'])} AS transition",
    )


def _pack_transition(next_states: Sequence[str]) -> str:
    return " + ".join(
        f"shiftleft({next_state}, {2 * drops})"
        for drops, next_state in enumerate(next_states)
    )


def _apply_transition(transition: str, drops: str) -> str:
    return f"(shiftright({transition}, 2 * {drops}) & 3)"


def _compose_transitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], opens: str
) -> DataFrame:
    """Add ``so_far``, the composition of a group's preceding transitions. Each group must be in one partition."""
    sorted_df = df.withColumn("opens", expr(opens)).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.mapInArrow(
        _compose_partition_transitions, schema_of(sorted_df.schema, so_far=INT)
    )


def _compose_partition_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    @cache
    def compose(first: int, second: int) -> int:
        return sum(
            (second >> 2 * (first >> 2 * drops & 3) & 3) << 2 * drops
            for drops in _DROP_COUNTS
        )

    acc = _IDENTITY_TRANSITION
    for batch in batches:
        prefixes = []
        for is_group_start, transition in zip(
            batch.column("opens").to_pylist(), batch.column("transition").to_pylist()
        ):
            prefixes.append(_IDENTITY_TRANSITION if is_group_start else acc)
            acc = compose(prefixes[-1], transition)
        yield batch.append_column("so_far", pa.array(prefixes, pa.int32()))
