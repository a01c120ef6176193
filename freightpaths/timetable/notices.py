"""Temporal joins between an itinerary's flight legs and schedule updates around its submission time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.times import whole_minutes
from freightpaths.operators.schedule import filter_by_carrier, exclude_codeshares
from freightpaths.runtime.as_of import as_of_join
from freightpaths.runtime.stage import materialize

_WITHDRAWAL_COLUMNS = ["op_flight", "dep_date", "dep_minute", "loaded_at"]


@dataclass(frozen=True)
class AlertWindow:
    """Time bounds for matching withdrawals to an itinerary. Both bounds are inclusive."""

    #: Maximum time between the withdrawal's load and the submission, in either direction.
    notice: timedelta = timedelta(weeks=1)
    #: The scheduled departure must be on the submission date or at most this many days later.
    departure_days: int = 14


def join_latest_publications(
    legs: DataFrame, schedule: DataFrame, config: RoutingConfig
) -> DataFrame:
    """Join each distinct leg to the carrier's latest schedule load for its lane as of ``submitted_at``.

    Adds the load's ``loaded_at``, latest ``published``, ``has_withdrawal`` and ``age_minutes``.
    These columns are null if nothing had been loaded for the lane yet.
    """
    loads = materialize(
        exclude_codeshares(filter_by_carrier(schedule, config))
        .where("published IS NOT NULL AND loaded_at IS NOT NULL")
        .groupBy(*MARKET_KEY, "loaded_at")
        .agg(
            *exprs(
                "max(published) AS published",
                "bool_or(publish_code <=> 'X') AS has_withdrawal",
            )
        )
    )
    joined = as_of_join(
        materialize(legs.distinct()).frame,
        loads,
        MARKET_KEY,
        "submitted_at",
        "loaded_at",
    )
    return joined.selectExpr(
        "*", f"{whole_minutes('loaded_at', 'submitted_at')} AS age_minutes"
    )


def extract_withdrawals(schedule: DataFrame, config: RoutingConfig) -> DataFrame:
    """Return the lane, flight and load time of each of the carrier's withdrawals, excluding codeshares."""
    return (
        exclude_codeshares(filter_by_carrier(schedule, config))
        .where("publish_code = 'X'")
        .select(*MARKET_KEY, *_WITHDRAWAL_COLUMNS)
        .dropna()
    )


def build_withdrawal_alerts(
    legs: DataFrame,
    withdrawals: DataFrame,
    window: AlertWindow = AlertWindow(),
    salts: int = 1,
) -> DataFrame:
    """Join each leg to the withdrawals on its lane that fall within the alert window.

    ``withdrawals`` comes from :func:`extract_withdrawals`. Either input may be static or streaming.

    The interval join runs as an equi-join on lane and submission date. Each withdrawal is exploded to
    one row per date it can match (none if it was loaded long before its flight), so nearly all joined
    pairs are alerts. Each join key is salted into ``salts`` buckets to reduce skew on busy lanes.
    """
    notice_interval = literal(window.notice)
    salted_legs = legs.where("submitted_at IS NOT NULL").selectExpr(
        "*",
        "unix_date(date(submitted_at)) AS day",
        f"pmod(hash(itinerary_id), {salts}) AS salt",
    )
    salted_withdrawals = (
        withdrawals.selectExpr(
            "*",
            f"greatest(unix_date(dep_date) - {window.departure_days}, unix_date(date(loaded_at - {notice_interval}))) AS first",
            f"least(unix_date(dep_date), unix_date(date(loaded_at + {notice_interval}))) AS last",
        )
        .where("first <= last")
        .selectExpr(*withdrawals.columns, "explode(sequence(first, last)) AS day")
        .selectExpr("*", f"explode(sequence(0, {salts - 1})) AS salt")
    )
    return (
        salted_legs.join(salted_withdrawals, [*MARKET_KEY, "day", "salt"])
        .where(
            f"loaded_at >= submitted_at - {notice_interval} AND loaded_at <= submitted_at + {notice_interval}"
        )
        .selectExpr(
            *legs.columns,
            *_WITHDRAWAL_COLUMNS,
            "loaded_at <= submitted_at AS already_known",
        )
    )
