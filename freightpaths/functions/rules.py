"""SQL predicates for freight connection rules and wide-body classification."""

from __future__ import annotations

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import literal, is_in


def is_widebody(equipment: str, config: RoutingConfig) -> str:
    """Check whether an aircraft type code is a wide-body. Null or unknown codes evaluate to false."""
    conditions = [
        f"startswith(trim({equipment}), {literal(prefix)})"
        for prefix in config.widebody_prefixes
    ]
    return f"coalesce({' OR '.join(conditions) or 'false'}, false)"


def widebody_available(daily_frequency: str, config: RoutingConfig) -> str:
    """Return a flag that is 1 if the daily wide-body frequency exceeds the configured threshold, else 0."""
    return f"IF({daily_frequency} > {literal(config.widebody_threshold)}, 1, 0)"


def is_home_country(country: str, config: RoutingConfig) -> str:
    """Check whether a country is the home country. An unknown country ('') is treated as foreign."""
    return f"({country} = {literal(config.home_country)})"


def is_connection_allowed(country: str, is_gateway: str, config: RoutingConfig) -> str:
    """Check the gateway rule: in the home country, freight may connect only at gateways."""
    return f"({is_gateway} OR NOT {is_home_country(country, config)})"


def is_trucking_allowed(
    origin_country: str, dest_country: str, config: RoutingConfig
) -> str:
    """Check whether a truck leg is allowed from the origin country to the destination country."""
    return f"({origin_country} = {dest_country} OR NOT {is_in(origin_country, config.truck_closed_countries)})"


def one_stop_countries_ok(
    before: str, at: str, after: str, config: RoutingConfig
) -> str:
    """Check the country rule for three consecutive stations.

    At least one must be in the home country, and freight must not leave a country and immediately re-enter it.
    """
    any_home_country = " OR ".join(
        is_home_country(country, config) for country in (before, at, after)
    )
    return f"(({any_home_country}) AND ({before} <> {after} OR {before} = {at}))"


def two_stop_countries_ok(
    origin: str, first: str, second: str, dest: str, config: RoutingConfig
) -> str:
    """Check the country rule for four consecutive stations.

    Both halves must pass the one-stop rule, at least one connection must be in the home country,
    and the origin and destination must not be in the same foreign country.
    """
    return (
        f"({one_stop_countries_ok(origin, first, second, config)}"
        f" AND {one_stop_countries_ok(first, second, dest, config)}"
        f" AND ({is_home_country(first, config)} OR {is_home_country(second, config)})"
        f" AND ({origin} <> {dest} OR {is_home_country(origin, config)}))"
    )
