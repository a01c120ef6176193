"""Flight models for block time prediction, wide-body imputation and withdrawal prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.rules import is_widebody
from freightpaths.models.linear import (
    HOLDOUT_FLIGHT_CONDITION,
    fit_logistic_regression,
    fit_linear_regression,
    one_hot_encode,
)
from freightpaths.operators.geography import Geography
from freightpaths.operators.schedule import FLIGHT_KEY, FLIGHT_KEY_BY_NUMBER, trim_codes
from freightpaths.runtime.stage import materialize
from freightpaths.timetable.revisions import NEWEST_IS_WITHDRAWN, listings

#: Identifies a service: one flight number on one lane, across all dates.
SERVICE_KEY = ["op_carrier", "op_flight", "origin", "dest"]

# Great-circle central angle between origin and destination. It is accurate enough for a feature
# and, unlike the geodesic, is defined for every pair of coordinates.
_ARC = (
    "acos(least(1, greatest(-1, sin(radians(origin_lat)) * sin(radians(dest_lat))"
    " + cos(radians(origin_lat)) * cos(radians(dest_lat)) * cos(radians(dest_lon - origin_lon)))))"
)
_NULLABLE_ARC = f"IF(origin_lat + dest_lat IS NULL, NULL, {_ARC}) AS arc"


def predict_block_times(schedule: DataFrame, geography: Geography) -> DataFrame:
    """Return the median and predicted gate-to-gate minutes for each held-out service.

    Predictions increase with distance and, because of prevailing winds, with its westward component.
    """
    services = (
        trim_codes(schedule)
        .where(
            "origin <> dest AND arr_gmt > dep_gmt AND op_carrier IS NOT NULL AND op_flight IS NOT NULL"
        )
        .selectExpr(*SERVICE_KEY, "dep_gmt", "arr_gmt")
        .distinct()
        .groupBy(*SERVICE_KEY)
        .agg(
            *exprs(
                "median(((arr_gmt - dep_gmt) DIV INTERVAL '0.000001' SECOND) / 6e7) AS actual_minutes"
            )
        )
    )
    examples = materialize(
        geography.locate(services, MARKET_KEY, ["lat", "lon"])
        .selectExpr(
            *SERVICE_KEY,
            "actual_minutes",
            _NULLABLE_ARC,
            "radians(pmod(dest_lon - origin_lon + 180, 360) - 180) AS turn_west",
            "radians(origin_lat + dest_lat) / 2 AS mid_latitude",
        )
        .where("arc IS NOT NULL")
    ).frame
    features = [
        "arc",
        "sqrt(arc)",
        "turn_west",
        "turn_west * cos(mid_latitude)",
        "sign(turn_west) * arc",
    ]
    minutes_expr = fit_linear_regression(
        examples.where(f"NOT ({HOLDOUT_FLIGHT_CONDITION})"), "actual_minutes", features
    )
    return examples.where(HOLDOUT_FLIGHT_CONDITION).selectExpr(
        *SERVICE_KEY,
        "actual_minutes",
        f"greatest({minutes_expr}, 1) AS predicted_minutes",
    )


def impute_widebodies(
    schedule: DataFrame, geography: Geography, config: RoutingConfig
) -> DataFrame:
    """Predict the wide-body ``probability`` for each service and seat count that is held out or has no aircraft type.

    Seat count is the main predictor. Freighters have no seats, so their predictions rely on lane distance.
    """
    body_type_expr = (
        "CASE WHEN coalesce(equipment, '') = '' THEN 'unknown'"
        f" WHEN {is_widebody('equipment', config)} THEN 'wide' ELSE 'narrow' END AS body"
    )
    distinct_examples = (
        trim_codes(schedule)
        .selectExpr(*SERVICE_KEY, "seats", body_type_expr)
        .dropna()
        .distinct()
    )
    examples = materialize(
        geography.locate(distinct_examples, MARKET_KEY, ["lat", "lon"]).selectExpr(
            *distinct_examples.columns, _NULLABLE_ARC
        )
    ).frame
    features = [
        "least(greatest(seats, 0), 1000)",
        "seats <= 0",
        "IF(seats <= 0, arc, 0)",
        "arc",
        "sqrt(arc)",
        "arc IS NULL",
    ]
    needs_prediction = f"body = 'unknown' OR {HOLDOUT_FLIGHT_CONDITION}"
    probability_expr = fit_logistic_regression(
        examples.where(f"NOT ({needs_prediction})"), "body = 'wide'", features
    )
    return examples.where(needs_prediction).selectExpr(
        *distinct_examples.columns, f"{probability_expr} AS probability"
    )


def predict_withdrawals(schedule: DataFrame) -> DataFrame:
    """Return each held-out flight's final withdrawal status and predicted withdrawal ``probability``.

    Features use only what was known at first publication: lead time, day of week, time of day
    and aircraft size.
    """
    flights = materialize(
        listings(schedule)
        .groupBy(*FLIGHT_KEY_BY_NUMBER)
        .agg(
            *exprs(
                f"{NEWEST_IS_WITHDRAWN} AS withdrawn",
                "min(struct(published, seats IS NULL, seats)) AS first",
            )
        )
        .selectExpr(
            *FLIGHT_KEY,
            "withdrawn",
            "first.seats AS seats",
            "datediff(dep_date, first.published) AS lead_days",
        )
    ).frame
    clipped_lead_days = "least(greatest(lead_days, 0), 730)"
    features = [
        clipped_lead_days,
        f"ln(1 + {clipped_lead_days})",
        *one_hot_encode("weekday(dep_date)", range(7)),
        *one_hot_encode("dep_minute DIV 120", range(12)),
        *one_hot_encode("width_bucket(seats, 1, 301, 6)", range(8)),
    ]
    probability_expr = fit_logistic_regression(
        flights.where(f"NOT ({HOLDOUT_FLIGHT_CONDITION})"), "withdrawn", features
    )
    return flights.where(HOLDOUT_FLIGHT_CONDITION).selectExpr(
        *FLIGHT_KEY, "withdrawn", f"{probability_expr} AS probability"
    )
