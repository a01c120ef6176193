"""Join-based flight path search.

A self-join of flight edges produces the one-stop paths, which are materialized with their circuity.
Joining one-stop paths on a shared leg produces the two-stop paths. Any rule on three consecutive
stations is therefore a predicate on one side of the second join, so Catalyst can push it down
and the paths it excludes are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.routes import MARKET_KEY, build_route
from freightpaths.functions.rules import one_stop_countries_ok, two_stop_countries_ok
from freightpaths.operators.geography import DetourLimits
from freightpaths.runtime.joins import fan_out_join, union_by_name
from freightpaths.runtime.stage import Stage, materialize

_SUB_LEG_MEASURES = ("front_circuity", "front_limit", "back_circuity", "back_limit")


class PathSearch:
    """Search for paths of one to three flights with no repeated station.

    Each path has its market key, ``route``, connecting stations (``via``), ``stops`` and these measures:

    * ``distance``, ``tot_freq`` and ``tot_wb``, summed in travel order because rankings compare them
      as doubles;
    * ``all_widebody``, whether every leg has wide-body service;
    * ``gateway_ok`` and ``country_ok``, the results of the connection rule checks;
    * for two-stop paths, the circuity and limit of the first two legs (``front_circuity``,
      ``front_limit``) and of the last two (``back_circuity``, ``back_limit``).
    """

    def __init__(
        self, flight_edges: Stage, limits: DetourLimits, config: RoutingConfig
    ) -> None:
        self.flight_edges = flight_edges
        self.limits = limits
        self.config = config
        self._connections = materialize(
            limits.with_circuity(_connections(flight_edges))
        )

    def paths(self, condition: str = "true") -> DataFrame:
        """Return the paths that satisfy a SQL condition on the path measures.

        The result also includes the market's ``gcd`` and ``max_circuity``, the path's ``circuity``,
        and ``wb_available``, which is ``all_widebody`` cast to 0/1.
        """
        up_to_one_stop_df = union_by_name(
            [
                _build_nonstop_paths(self.flight_edges.frame, self.limits),
                _build_one_stop_paths(self._connections.frame, self.config),
            ]
        ).selectExpr("*", *(f"double(NULL) AS {name}" for name in _SUB_LEG_MEASURES))
        two_stop_df = self.limits.with_circuity(
            _build_two_stop_paths(self._connections, self.config).where(condition)
        )
        return union_by_name(
            [up_to_one_stop_df.where(condition), two_stop_df]
        ).selectExpr("*", "int(all_widebody) AS wb_available")


def within_limit(scale: str = "1") -> str:
    """Build a SQL predicate checking that a path is within its market's detour limit, optionally scaled."""
    return f"circuity <= max_circuity * {scale}"


def sub_legs_within_limit(scale: str = "1") -> str:
    """Build a SQL predicate checking that both two-leg segments of a two-stop path are within their limits.

    A segment with no direct distance passes.
    """
    return " AND ".join(
        f"({segment}_circuity IS NULL OR {segment}_circuity <= {segment}_limit * {scale})"
        for segment in ("front", "back")
    )


def _connections(flight_edges: Stage) -> DataFrame:
    """Self-join flights on a connecting ``hub``, keeping the second leg's measures alongside the totals."""
    inbound = flight_edges.select(
        "origin",
        "origin_country",
        "dest AS hub",
        "dest_country AS hub_country",
        "dest_open AS hub_open",
        "distance AS first_distance",
        "freq AS first_freq",
        "wb AS first_wb",
        "wb_available = 1 AS first_widebody",
    )
    outbound = flight_edges.select(
        "origin AS hub",
        "dest",
        "dest_country",
        "distance AS last_distance",
        "freq AS last_freq",
        "wb AS last_wb",
        "wb_available = 1 AS last_widebody",
    )
    return (
        fan_out_join(inbound, outbound, ["hub"])
        .where("origin <> dest")
        .selectExpr(
            "* EXCEPT (first_distance, first_freq, first_wb, first_widebody, last_widebody)",
            "first_distance + last_distance AS distance",
            "first_freq + last_freq AS tot_freq",
            "first_wb + last_wb AS tot_wb",
            "first_widebody AND last_widebody AS all_widebody",
        )
    )


def _build_nonstop_paths(flight_edges: DataFrame, limits: DetourLimits) -> DataFrame:
    return limits.with_limit(
        flight_edges.selectExpr("*", "distance AS gcd")
    ).selectExpr(
        *MARKET_KEY,
        f"{build_route('origin', 'dest')} AS route",
        "CAST(array() AS array<string>) AS via",
        "0 AS stops",
        "distance",
        "freq AS tot_freq",
        "wb AS tot_wb",
        "wb_available = 1 AS all_widebody",
        "true AS gateway_ok",
        "true AS country_ok",
        "gcd",
        "max_circuity",
        "1D AS circuity",
    )


def _build_one_stop_paths(connections: DataFrame, config: RoutingConfig) -> DataFrame:
    return connections.selectExpr(
        *MARKET_KEY,
        f"{build_route('origin', 'hub', 'dest')} AS route",
        "array(hub) AS via",
        "1 AS stops",
        "distance",
        "tot_freq",
        "tot_wb",
        "all_widebody",
        "hub_open AS gateway_ok",
        f"{one_stop_countries_ok('origin_country', 'hub_country', 'dest_country', config)} AS country_ok",
        "gcd",
        "max_circuity",
        "circuity",
    )


def _build_two_stop_paths(connections: Stage, config: RoutingConfig) -> DataFrame:
    front_segments = connections.select(
        "origin",
        "hub AS cp_1",
        "dest AS cp_2",
        "origin_country",
        "hub_country AS cp_1_country",
        "dest_country AS cp_2_country",
        "hub_open AS cp_1_open",
        "distance",
        "tot_freq",
        "tot_wb",
        "all_widebody AS front_widebody",
        "circuity AS front_circuity",
        "max_circuity AS front_limit",
    )
    back_segments = connections.select(
        "origin AS cp_1",
        "hub AS cp_2",
        "dest",
        "dest_country",
        "hub_open AS cp_2_open",
        "last_distance",
        "last_freq",
        "last_wb",
        "all_widebody AS back_widebody",
        "circuity AS back_circuity",
        "max_circuity AS back_limit",
    )
    country_condition = two_stop_countries_ok(
        "origin_country", "cp_1_country", "cp_2_country", "dest_country", config
    )
    return (
        fan_out_join(front_segments, back_segments, ["cp_1", "cp_2"])
        .where("origin <> dest")
        .selectExpr(
            *MARKET_KEY,
            f"{build_route('origin', 'cp_1', 'cp_2', 'dest')} AS route",
            "array(cp_1, cp_2) AS via",
            "2 AS stops",
            "distance + last_distance AS distance",
            "tot_freq + last_freq AS tot_freq",
            "tot_wb + last_wb AS tot_wb",
            "front_widebody AND back_widebody AS all_widebody",
            "cp_1_open AND cp_2_open AS gateway_ok",
            f"{country_condition} AS country_ok",
            *_SUB_LEG_MEASURES,
        )
    )
