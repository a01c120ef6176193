"""Validate and score itineraries submitted by customers and planners."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.rules import widebody_available
from freightpaths.operators.geography import DetourLimits
from freightpaths.operators.network import EDGE_MEASURES
from freightpaths.operators.sequences import (
    LEG_KEY,
    explode_legs,
    legs_with_edges,
    rule_verdicts,
    with_rule_attributes,
)
from freightpaths.operators.trucks import truck_position
from freightpaths.runtime.stage import Stage

SCORE_COLUMNS = [
    "mode",
    "stops",
    "distance",
    "circuity",
    "tot_freq",
    "tot_wb",
    "wb_available",
]

_WELL_FORMED = (
    "size(stations) >= 2 AND size(modes) = size(stations) - 1"
    " AND forall(stations, station -> station IS NOT NULL) AND forall(modes, mode -> mode IN ('F', 'T'))"
)
_PATTERN_VERDICT = f"IF({_WELL_FORMED}, IF(array_join(modes, '') RLIKE '^T?F+T?$', 'ok', 'bad_pattern'), 'malformed') AS verdict"


def check_modes(itineraries: DataFrame) -> DataFrame:
    """Return each itinerary's ``verdict`` (ok, bad_pattern or malformed) and ``truck_position``.

    A valid itinerary has at least one flight, and trucks only as its first or last leg.
    """
    position = truck_position("get(modes, 0) = 'T'", "try_element_at(modes, -1) = 'T'")
    return itineraries.selectExpr(
        "itinerary_id",
        _PATTERN_VERDICT,
        f"IF(verdict = 'ok', {position}, NULL) AS truck_position",
    ).distinct()


def itinerary_legs(itineraries: DataFrame, edges: Stage) -> DataFrame:
    """Return the legs of well-formed itineraries with edge measures; ``complete`` means every leg matched an edge."""
    well_formed = itineraries.where(_WELL_FORMED).dropDuplicates(["itinerary_id"])
    return legs_with_edges(well_formed, edges, "itinerary_id").selectExpr(
        "itinerary_id",
        "leg_no",
        "leg_origin AS origin",
        "leg_dest AS dest",
        "mode",
        *EDGE_MEASURES,
        "bool_and(distance IS NOT NULL) OVER (PARTITION BY itinerary_id) AS complete",
    )


def flight_legs(itineraries: DataFrame) -> DataFrame:
    """Return the flight legs of well-formed itineraries with their submission time. Duplicates are preserved."""
    legs = explode_legs(
        itineraries.where(_WELL_FORMED),
        "itinerary_id",
        "submitted_at",
        "modes[leg_index] AS mode",
    )
    return legs.where("mode = 'F'").selectExpr(
        "itinerary_id",
        "leg_no",
        "leg_origin AS origin",
        "leg_dest AS dest",
        "submitted_at",
    )


def score_itineraries(
    itineraries: DataFrame,
    edges: Stage,
    truck_only: Stage,
    limits: DetourLimits,
    config: RoutingConfig,
) -> DataFrame:
    """Return one row per itinerary, with ``verdict`` set to the first failed rule or ok. Only ok rows have scores."""
    validated = (
        itineraries.dropDuplicates(["itinerary_id"])
        .selectExpr("*", _PATTERN_VERDICT)
        .selectExpr(
            "itinerary_id",
            "verdict",
            "IF(verdict = 'ok', stations, NULL) AS stations",
            "modes",
        )
    )
    legs = with_rule_attributes(
        legs_with_edges(validated, edges, "itinerary_id", "verdict"),
        limits.geography,
        truck_only,
    )
    aggregated = legs.groupBy("itinerary_id", "verdict").agg(
        *exprs(
            "min_by(leg_origin, leg_no) AS origin",
            "max_by(leg_dest, leg_no) AS dest",
            f"{' AND '.join(rule_verdicts(config).values())} AS stations_ok",
            "count(distance) = count(*) AS complete",
            "bool_or(mode = 'T') AS has_truck",
            "min(wb_available) AS least_available",
            "sort_array(collect_list(struct(leg_no, distance, freq, wb))) AS legs",
        )
    )

    def sum_in_leg_order(measure: str) -> str:
        return f"aggregate(legs.{measure}, 0D, (total, leg) -> total + leg)"

    totals = aggregated.selectExpr(
        "* EXCEPT (legs)",
        "size(legs) - 1 AS stops",
        f"{sum_in_leg_order('distance')} AS distance",
        f"{sum_in_leg_order('freq')} AS tot_freq",
        f"{sum_in_leg_order('wb')} AS tot_wb",
    )
    scored = limits.with_circuity(totals).selectExpr(
        "* EXCEPT (verdict)",
        """CASE WHEN verdict <> 'ok' THEN verdict
                WHEN NOT stations_ok THEN 'station_rule'
                WHEN max_circuity IS NULL THEN 'no_band'
                WHEN NOT complete THEN 'missing_leg'
                WHEN circuity > max_circuity THEN 'too_circuitous'
                ELSE 'ok' END AS verdict""",
        "IF(has_truck, 'T', 'F') AS mode",
        f"IF(has_truck, {widebody_available('tot_wb', config)}, least_available) AS wb_available",
    )
    return scored.selectExpr(
        "itinerary_id",
        "verdict",
        *(f"IF(verdict = 'ok', {name}, NULL) AS {name}" for name in SCORE_COLUMNS),
    )


def frequent_legs(
    itineraries: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find the legs that account for at least ``share`` of all submitted legs, using a frequent-items sketch.

    ``uses`` is approximate, with an absolute error below ``error * total_uses``. Legs that miss the
    threshold by less than that margin may also be returned.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # The sketch's error is at most 3.5 / max_items_tracked of the total, which here is half the allowed error.
    max_items_tracked = ceil(7 / error)
    routings = itineraries.selectExpr("itinerary_id", "stations").distinct()
    return (
        explode_legs(routings)
        .dropna(subset=LEG_KEY)
        .selectExpr(
            f"approx_top_k(to_json(array(leg_origin, leg_dest)), {ceil(1 / (share - error))}, {max_items_tracked}) AS top",
            "count(*) AS total_uses",
        )
        .selectExpr("inline(top) AS (leg, uses)", "total_uses")
        .where(f"uses >= {literal(share - error / 2)} * total_uses")
        .selectExpr("from_json(leg, 'array<string>') AS ends", "uses", "total_uses")
        .selectExpr("ends[0] AS origin", "ends[1] AS dest", "uses", "total_uses")
    )
