"""The declared schema and delivery format of every input. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto


class Delivery(Enum):
    """The format in which the upstream provider delivers an input."""

    FIXED_WIDTH = auto()
    CSV_WITH_HEADER = auto()
    CSV_BY_POSITION = auto()
    TABLE = auto()


@dataclass(frozen=True)
class InputSpec:
    """An input's format, columns and types. ``line_no``, if present, gives the row order within the file."""

    delivery: Delivery
    columns: dict[str, str]
    #: A missing optional input is treated as empty.
    optional: bool = False

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_LINE_COLUMNS = {"line_no": "bigint", "line": "string"}

INPUTS = {
    "station_lines": InputSpec(Delivery.FIXED_WIDTH, _LINE_COLUMNS),
    "station_products": InputSpec(
        Delivery.CSV_WITH_HEADER, _string_columns("code", "product_type", "direction")
    ),
    "station_facilities": InputSpec(
        Delivery.CSV_WITH_HEADER,
        _string_columns("code", "facility_type", "customs_port"),
    ),
    "station_master": InputSpec(
        Delivery.TABLE, _string_columns("code", "country", "gateway")
    ),
    "circuity_bands": InputSpec(
        Delivery.CSV_BY_POSITION,
        {
            "line_no": "bigint",
            "start_mile": "double",
            "end_mile": "double",
            "max_circuity": "double",
        },
    ),
    "flight_schedule": InputSpec(
        Delivery.TABLE,
        {
            "op_carrier": "string",
            "op_flight": "bigint",
            "mkt_carrier": "string",
            "mkt_flight": "bigint",
            "origin": "string",
            "dest": "string",
            "dep_date": "date",
            "dep_minute": "int",
            "published": "date",
            "publish_code": "string",
            "passenger": "string",
            "equipment": "string",
            "seats": "int",
            "service_type": "string",
            "first_sale_date": "date",
            "arr_date": "date",
            "arr_minute": "int",
            "dep_gmt": "timestamp_ntz",
            "arr_gmt": "timestamp_ntz",
            "loaded_at": "timestamp_ntz",
        },
    ),
    "truck_schedule": InputSpec(Delivery.CSV_WITH_HEADER, _string_columns("lane")),
    "manual_route_lines": InputSpec(Delivery.FIXED_WIDTH, _LINE_COLUMNS, optional=True),
    "current_routes": InputSpec(
        Delivery.CSV_BY_POSITION,
        _string_columns(
            "origin",
            "dest",
            "priority",
            "via_station",
            "connections",
            "distance_km",
            "route",
        ),
    ),
    "earlier_guide": InputSpec(
        Delivery.CSV_WITH_HEADER,
        _string_columns("origin", "dest", "route", "priority", "distance_km"),
    ),
    "earlier_paths": InputSpec(
        Delivery.TABLE,
        {
            **_string_columns(
                "stage", "origin", "dest", "cp_1", "cp_2", "cp_3", "cp_4"
            ),
            "stops": "int",
            "mode": "string",
            "source_priority": "int",
            "tot_freq": "double",
            "tot_wb": "double",
            "wb_available": "int",
            "circuity": "double",
            "distance": "double",
            "route": "string",
        },
    ),
    "itineraries": InputSpec(
        Delivery.TABLE,
        {
            "itinerary_id": "bigint",
            "submitted_at": "timestamp_ntz",
            "stations": "array<string>",
            "modes": "array<string>",
        },
    ),
    "freight_demand": InputSpec(
        Delivery.TABLE,
        {
            "demand_id": "bigint",
            **_string_columns("origin", "dest"),
            "ship_date": "date",
            "weight_kg": "int",
        },
    ),
    "road_distances": InputSpec(
        Delivery.TABLE,
        {**_string_columns("origin", "dest"), "miles": "int", "sea_crossing": "string"},
    ),
}
