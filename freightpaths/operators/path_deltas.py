"""Incrementally compute the strict paths that are added, removed or updated when flight edges change.

The state persisted between runs is a table of *chains*: every edge, every pair of edges that could be
part of a strict two-stop path, and every strict two-stop path. Chains that are valid paths themselves
are flagged ``strict``. A chain is the join of two overlapping shorter chains, and is new if either of them
is. Given new shorter chains N and kept ones K, the new longer chains are ``N JOIN (K UNION N)`` and
``K JOIN N``. Each is produced exactly once, and ``K JOIN K`` is never computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, ROUTE_KEY, build_route
from freightpaths.functions.rules import one_stop_countries_ok, two_stop_countries_ok
from freightpaths.operators.geography import DetourLimits
from freightpaths.operators.search import within_limit
from freightpaths.runtime.joins import compact_partitions, fan_out_join, union_by_name
from freightpaths.runtime.stage import Stage, materialize

_CHAIN_COLUMN_TYPES = {
    **dict.fromkeys(ROUTE_KEY, "string"),
    "stops": "int",
    "stations": "array<string>",
    "countries": "array<string>",
    "dest_open": "boolean",
    "distance": "double",
    "last_distance": "double",
    "leg_service": "array<int>",
    "strict": "boolean",
}
CHAIN_COLUMNS = list(_CHAIN_COLUMN_TYPES)
CHAIN_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in _CHAIN_COLUMN_TYPES.items()
)

# A leg's service is its edge's wb_available, or this sentinel if the edge was removed.
# A chain's service is the minimum across its legs.
_SERVICE_REMOVED = -1
_CHAIN_SERVICE = "array_min(leg_service)"
IS_ACTIVE = f"{_CHAIN_SERVICE} <> {_SERVICE_REMOVED}"

_MAX_LEGS = 3
# Estimated join fan-out (overlapping chains per chain). Only used to size tasks.
_OVERLAPS = 20


def find_changed_edges(
    chains: DataFrame, flight_edges: DataFrame, limits: DetourLimits
) -> Stage:
    """Return the edges whose service changed, as chains. ``before`` is the stored service, or null for a new edge."""
    stored_edges = chains.where("stops = 0").selectExpr(
        *MARKET_KEY, f"{_CHAIN_SERVICE} AS before"
    )
    attr_aggs = (
        f"max({name}) AS {name}"
        for name in (
            "before",
            "distance",
            "origin_country",
            "dest_country",
            "dest_open",
        )
    )
    service_agg = f"coalesce(max(wb_available), {_SERVICE_REMOVED}) AS now"
    compared = (
        union_by_name([stored_edges, flight_edges])
        .groupBy(*MARKET_KEY)
        .agg(*exprs(*attr_aggs, service_agg))
    )
    changed = _edges_to_chains(compared.where("before IS DISTINCT FROM now"), limits)
    return materialize(changed, new="count_if(before IS NULL)")


def find_changed_chains(
    chains: DataFrame, edges: Stage, limits: DetourLimits, config: RoutingConfig
) -> DataFrame:
    """Return the current state of every chain that uses an edge from :func:`find_changed_edges`.

    ``before`` holds the previous service. Removed edges and aircraft changes take one pass over the
    stored chains. Only new edges trigger a path search.
    """
    updated = _with_current_service(chains, edges)
    if not edges.metrics["new"]:
        return updated.where("touched").drop("touched")

    count_exprs = {f"with_{stops}": f"count_if(stops = {stops})" for stops in (0, 1)}
    stored = compact_partitions(
        materialize(updated.where("touched OR stops < 2"), **count_exprs)
    )
    active_by_stops = [
        stored.where(f"stops = {stops} AND {IS_ACTIVE}", stored.metrics[name]).select(
            *CHAIN_COLUMNS
        )
        for stops, name in enumerate(count_exprs)
    ]
    nonstop = edges.where("before IS NULL", edges.metrics["new"]).select(*CHAIN_COLUMNS)
    one_stop = compact_partitions(
        materialize(
            _lawful(_extend_chains(active_by_stops[0], nonstop), 1, limits, config)
        )
    )
    two_stop = _lawful(_extend_chains(active_by_stops[1], one_stop), 2, limits, config)
    return union_by_name(
        [
            stored.frame.where("touched").drop("touched"),
            nonstop.frame,
            one_stop.frame,
            two_stop,
        ]
    )


def path_changes(changed_chains: DataFrame) -> DataFrame:
    """Return the strict paths from :func:`find_changed_chains` that were gained, lost or changed wide-body service."""
    change_expr = (
        f"CASE WHEN before IS NULL THEN 'gained' WHEN now = {_SERVICE_REMOVED} THEN 'lost'"
        " WHEN now > before THEN 'widebody_gained' WHEN now < before THEN 'widebody_lost' END AS change"
    )
    return (
        changed_chains.where("strict")
        .selectExpr("*", f"{_CHAIN_SERVICE} AS now")
        .selectExpr(
            *ROUTE_KEY,
            change_expr,
            "stops",
            "distance",
            f"IF(now = {_SERVICE_REMOVED}, before, now) AS wb_available",
        )
        .where("change IS NOT NULL")
    )


def strict_routes(chains: DataFrame) -> DataFrame:
    """Return the stored chains that are strict paths."""
    return chains.where("strict").selectExpr(
        *ROUTE_KEY, "stops", "distance", f"{_CHAIN_SERVICE} AS wb_available"
    )


def _with_current_service(chains: DataFrame, edges: Stage) -> DataFrame:
    """Update ``leg_service`` from the changed edges and flag the affected chains as ``touched``."""
    legs = range(_MAX_LEGS)
    # Pad positions past the last station with the route: it matches no edge and, unlike null, does not skew the join.
    df = chains.selectExpr(
        "*",
        *(
            f"coalesce(get(stations, {i}), route) AS at_{i}"
            for i in range(_MAX_LEGS + 1)
        ),
    )
    for leg in legs:
        join_keys = [f"at_{leg}", f"at_{leg + 1}"]
        changes = edges.lookup(
            f"origin AS {join_keys[0]}",
            f"dest AS {join_keys[1]}",
            f"{_CHAIN_SERVICE} AS now_{leg}",
        )
        df = df.join(changes, join_keys, "left")
    current_service = ", ".join(
        f"coalesce(now_{leg}, get(leg_service, {leg}))" for leg in legs
    )
    return df.selectExpr(
        *chains.drop("leg_service").columns,
        f"{_CHAIN_SERVICE} AS before",
        f"slice(array({current_service}), 1, stops + 1) AS leg_service",
        f"coalesce({', '.join(f'now_{leg}' for leg in legs)}) IS NOT NULL AS touched",
    )


def _edges_to_chains(edges: DataFrame, limits: DetourLimits) -> DataFrame:
    with_limits = limits.with_limit(
        edges.selectExpr("*", "distance AS gcd", "1D AS circuity")
    )
    return with_limits.selectExpr(
        "*",
        f"{build_route(*MARKET_KEY)} AS route",
        "0 AS stops",
        "array(origin, dest) AS stations",
        "array(origin_country, dest_country) AS countries",
        "distance AS last_distance",
        "array(now) AS leg_service",
        f"coalesce({within_limit()}, false) AS strict",
    ).select(*CHAIN_COLUMNS, "before")


def _extend_chains(kept: Stage, new: Stage) -> DataFrame:
    """Build the chains that are one leg longer and have a new chain as their prefix or suffix."""
    all_chains = kept.union(new)
    new_fraction = (new.rows + 1) / (all_chains.rows + 1)
    return union_by_name(
        [
            _overlaps(new, all_chains, _OVERLAPS),
            _overlaps(kept, new, _OVERLAPS * new_fraction),
        ]
    )


def _overlaps(fronts: Stage, backs: Stage, growth: float) -> DataFrame:
    """Join ``fronts`` to ``backs`` on their overlapping stations and append the last leg of each match.

    Only chains that end at a station where freight may connect are extended.
    """
    prefixes = fronts.where("dest_open").select(
        "* EXCEPT (dest, dest_open, last_distance, strict)",
        "slice(stations, 2, stops + 1) AS shared",
    )
    suffixes = backs.select(
        "slice(stations, 1, stops + 1) AS shared",
        "dest",
        "dest_open",
        "last_distance",
        "countries[stops + 1] AS last_country",
        "leg_service[stops] AS last_service",
    )
    return (
        fan_out_join(prefixes, suffixes, ["shared"], growth)
        .where("origin <> dest")
        .selectExpr(
            *MARKET_KEY,
            f"{build_route('route', 'dest')} AS route",
            "stops + 1 AS stops",
            "array_append(stations, dest) AS stations",
            "array_append(countries, last_country) AS countries",
            "dest_open",
            "distance + last_distance AS distance",
            "last_distance",
            "array_append(leg_service, last_service) AS leg_service",
        )
    )


def _lawful(
    chains: DataFrame, stops: int, limits: DetourLimits, config: RoutingConfig
) -> DataFrame:
    """Filter to the chains that satisfy the country rule and their circuity limit.

    One-stop chains with no direct distance are retained, since they can still be part of a two-stop path.
    """
    countries_ok = one_stop_countries_ok if stops == 1 else two_stop_countries_ok
    allowed = chains.where(
        countries_ok(*(f"countries[{i}]" for i in range(stops + 2)), config)
    )
    flagged = limits.with_circuity(allowed).selectExpr(
        "*", f"coalesce({within_limit()}, false) AS strict"
    )
    return flagged.where("strict OR (stops = 1 AND gcd IS NULL)").select(*CHAIN_COLUMNS)
