"""Business parameters for a routing run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class RoutingConfig:
    """Parameters that, together with the input data, determine which routes a run publishes."""

    #: The airline whose own flights make up the network.
    carrier: str
    #: Flights are included from this date through ``horizon_days`` later, inclusive.
    as_of: date
    horizon_days: int = 120

    #: The country treated as domestic by the customs, gateway and country rules.
    home_country: str = "US"
    #: Countries that trucks may enter but not leave.
    truck_closed_countries: tuple[str, ...] = ("GB",)
    #: The daily frequency assigned to a truck leg, which is treated as always available.
    truck_frequency: float = 999.0

    #: Aircraft type code prefixes that identify wide-bodies.
    widebody_prefixes: tuple[str, ...] = ("33", "76", "77", "78")
    #: Wide-body service is available when the daily wide-body frequency exceeds this threshold.
    widebody_threshold: float = 0.05

    #: Limits for the single extra path added to a market without wide-body service.
    relaxed_max_circuity: float = 3.0
    relaxed_max_miles: float = 7000.0
    #: A two-stop relaxed path must satisfy one tier: (exclusive circuity limit, inclusive limit for each half).
    relaxed_tiers: tuple[tuple[float, float], ...] = ((3.0, 1.5), (1.7, 2.0))

    #: Truck legs extend a market's top N flight paths, plus any others above this daily wide-body frequency.
    truck_base_size: int = 10
    truck_base_widebodies: float = 0.02
    #: Number of truck-assisted paths kept for markets without and with flight-only service, respectively.
    new_market_truck_paths: int = 10
    served_market_truck_paths: int = 3

    #: Routes per market at each step of the ranking.
    small_pool_size: int = 8
    large_pool_offers: int = 16
    interleaved_size: int = 40
    export_size: int = 30
    guide_size: int = 7

    #: Whether routes currently in use fill the slots left empty by computed routes.
    overlay_current_routes: bool = False

    def __post_init__(self) -> None:
        if not self.carrier:
            raise ValueError("carrier must not be empty")
        if self.horizon_days < 0:
            raise ValueError("horizon_days must not be negative")
        for name in (
            "small_pool_size",
            "interleaved_size",
            "export_size",
            "guide_size",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def horizon_end(self) -> date:
        """The last departure date included in the horizon."""
        return self.as_of + timedelta(days=self.horizon_days)
