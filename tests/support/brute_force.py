"""Brute-force reference implementation of the routing rules, for networks of about a dozen stations.

Each permutation of stations is evaluated independently, so this shares no join, window or pruning logic with the
library or with its SQL statements.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import pairwise, permutations, product

import numpy as np

from freightpaths.functions.geodesy import METRES_PER_MILE, geodesic_metres
from tests.support.world import NARROW, WIDE, InputBuilder

_CIRCUITY_BANDS = [
    (0, 700, 2.2),
    (700, 1500, 1.7),
    (1700, 2600, 1.5),
    (2600, 9000, 1.3),
]


def countries_allowed(countries: tuple[str, ...]) -> bool:
    """Check the country rules against a path's pattern of home (H) and foreign (F) stations."""
    pattern = "".join("H" if country == "US" else "F" for country in countries)
    if len(pattern) not in (3, 4):
        return True
    if "FFF" in pattern or "HFH" in pattern or pattern[1:-1] == "FF":
        return False
    reentry_pairs = [(i, j) for i, j in ((0, 2), (1, 3), (0, 3)) if j < len(pattern)]
    return not any(
        pattern[i] == "F" and countries[i] == countries[j] for i, j in reentry_pairs
    )


@dataclass(frozen=True)
class Trip:
    """A path and its metrics."""

    stations: tuple[str, ...]
    miles: float
    circuity: float
    freq: float = 0.0
    wb: float = 0.0
    wide: bool = False
    by_truck: bool = False
    by_hand: bool = False


class RandomNetwork:
    """A synthetic network that populates an :class:`InputBuilder` and computes its expected routing guide."""

    def __init__(self, builder: InputBuilder, seed: int, size: int = 16) -> None:
        rng = random.Random(seed)
        self.codes = [letter * 3 for letter in "ABCDEFGHIJKLMNOP"[:size]]
        self.country = {
            code: rng.choice(["US"] * 5 + ["GB", "FR", ""]) for code in self.codes
        }
        self.gateways = {code for code in self.codes if rng.random() < 0.7}
        customs_ports = {code for code in self.codes if rng.random() < 0.8}
        coords = {
            code: (rng.randint(100, 220) / 4, rng.randint(240, 440) / 4)
            for code in self.codes
        }
        for code in self.codes:
            builder.station(
                code,
                *coords[code],
                self.country[code],
                gateway=code in self.gateways,
                customs=code in customs_ports,
            )
        for band in _CIRCUITY_BANDS:
            builder.band(*band)

        pairs = list(permutations(self.codes, 2))
        metres = geodesic_metres(
            *np.array([(*coords[origin], *coords[dest]) for origin, dest in pairs]).T
        )
        self.miles = dict(
            zip(pairs, np.round(metres / METRES_PER_MILE, 6).tolist(), strict=True)
        )
        self.flown, self.driven = {}, set()
        for origin, dest in pairs:
            if rng.random() < 0.5:
                aircraft = rng.choices([WIDE, NARROW, NARROW], k=rng.randint(1, 3))
                for equipment in aircraft:
                    builder.flight(origin, dest, equipment)
                if (
                    self.country[origin] != "US"
                    or self.country[dest] == "US"
                    or origin in customs_ports
                ):
                    self.flown[origin, dest] = (
                        float(len(aircraft)),
                        float(aircraft.count(WIDE)),
                    )
            if rng.random() < 0.12:
                builder.trucks(f"{origin}-{dest}")
                if self.country[origin] != "GB" or self.country[dest] == "GB":
                    self.driven.add((origin, dest))
        self.entered = {
            tuple(rng.sample(self.codes, rng.choice((3, 4)))) for _ in range(80)
        }
        for origin, *connections, dest in sorted(self.entered):
            builder.add("manual_route_lines", line=origin + dest + "".join(connections))

    def guide(self) -> list[tuple]:
        """Return the sorted rows of the routing guide."""
        return sorted(
            (
                *market,
                "-".join(trip.stations),
                priority,
                int(trip.miles / 0.62137119 + 0.5),
            )
            for market, trips in self.all_trips().items()
            for priority, trip in enumerate(_interleave(trips)[:7], 1)
        )

    def all_trips(self) -> dict[tuple[str, str], list[Trip]]:
        """Return the selected paths for each market."""
        trips_by_market = {
            market: self._flight_trips(*market)
            for market in permutations(self.codes, 2)
        }
        truck_variants = defaultdict(dict)
        for has_pickup, has_delivery in ((True, False), (False, True), (True, True)):
            for (origin, dest), trips in trips_by_market.items():
                prefixes = (
                    [(a,) for a, b in self.driven if b == origin]
                    if has_pickup
                    else [()]
                )
                suffixes = (
                    [(b,) for a, b in self.driven if a == dest]
                    if has_delivery
                    else [()]
                )
                for prefix, base_trip, suffix in product(
                    prefixes, _select_truck_base_trips(trips), suffixes
                ):
                    trip = self._trip(
                        prefix + base_trip.stations + suffix, has_pickup, has_delivery
                    )
                    if (
                        trip
                        and self._direct_enough(trip.stations)
                        and self._connects(trip.stations, self.gateways)
                    ):
                        truck_variants[trip.stations[0], trip.stations[-1]].setdefault(
                            trip.stations, trip
                        )
        for market, variants in truck_variants.items():
            existing_routes = {trip.stations for trip in trips_by_market[market]}
            new_trips = [
                trip
                for trip in variants.values()
                if trip.stations not in existing_routes
            ]
            new_trips.sort(
                key=lambda t: (
                    not t.wide,
                    len(t.stations),
                    t.circuity,
                    -t.wb,
                    -t.freq,
                    t.stations,
                )
            )
            trips_by_market[market] += new_trips[: 3 if existing_routes else 10]
        return trips_by_market

    def strict_trips(self, origin: str, dest: str, gateways: set[str]) -> list[Trip]:
        """Return a market's paths that satisfy the strict rules, using only the given gateways."""
        return [
            trip
            for trip in self._flown_trips(origin, dest)
            if all(
                map(self._direct_enough, [trip.stations, *_get_two_leg_subpaths(trip)])
            )
            and self._lawful(trip.stations, gateways)
        ]

    def _flight_trips(self, origin: str, dest: str) -> list[Trip]:
        trips = self.strict_trips(origin, dest, self.gateways)
        relaxed_trips = [
            trip for trip in self._flown_trips(origin, dest) if self._relaxed(trip)
        ]
        if relaxed_trips and not any(trip.wide for trip in trips):
            best = min(relaxed_trips, key=lambda trip: (trip.circuity, trip.stations))
            trips += [best] if self._lawful(best.stations, self.gateways) else []
        for stations in self.entered - {trip.stations for trip in trips}:
            if (stations[0], stations[-1]) == (origin, dest) and self._direct_enough(
                stations
            ):
                trips.append(
                    Trip(
                        stations,
                        self._length(stations),
                        self._circuity(stations),
                        by_hand=True,
                    )
                )
        return trips

    def _flown_trips(self, origin: str, dest: str) -> Iterable[Trip]:
        other_codes = [code for code in self.codes if code not in (origin, dest)]
        return filter(
            None,
            (
                self._trip((origin, *via, dest))
                for stops in range(3)
                for via in permutations(other_codes, stops)
            ),
        )

    def _trip(
        self,
        stations: tuple[str, ...],
        has_pickup: bool = False,
        has_delivery: bool = False,
    ) -> Trip | None:
        legs = [
            self.flown.get(leg)
            for leg in pairwise(stations[has_pickup : len(stations) - has_delivery])
        ]
        if None in legs or stations[0] == stations[-1]:
            return None
        freq, wb = map(sum, zip(*legs, strict=True))
        trip = Trip(
            stations,
            self._length(stations),
            self._circuity(stations),
            freq,
            wb,
            all(leg[1] for leg in legs),
        )
        return (
            replace(
                trip,
                freq=freq + 999 * (has_pickup + has_delivery),
                wide=wb > 0,
                by_truck=True,
            )
            if has_pickup or has_delivery
            else trip
        )

    def _length(self, stations: tuple[str, ...]) -> float:
        return float(np.cumsum([self.miles[leg] for leg in pairwise(stations)])[-1])

    def _circuity(self, stations: tuple[str, ...]) -> float:
        return self._length(stations) / self.miles[stations[0], stations[-1]]

    def _direct_enough(self, stations: tuple[str, ...]) -> bool:
        direct_miles = self.miles[stations[0], stations[-1]]
        return any(
            start <= direct_miles < end and self._circuity(stations) <= limit
            for start, end, limit in _CIRCUITY_BANDS
        )

    def _relaxed(self, trip: Trip) -> bool:
        max_subpath_circuity = max(
            map(self._circuity, _get_two_leg_subpaths(trip)), default=0
        )
        return (
            trip.wide
            and trip.miles <= 7000
            and trip.circuity < 3
            and max_subpath_circuity <= (2 if trip.circuity < 1.7 else 1.5)
        )

    def _connects(self, stations: tuple[str, ...], gateways: set[str]) -> bool:
        return all(
            self.country[code] != "US" or code in gateways for code in stations[1:-1]
        )

    def _lawful(self, stations: tuple[str, ...], gateways: set[str]) -> bool:
        return self._connects(stations, gateways) and countries_allowed(
            tuple(self.country[code] for code in stations)
        )


def _get_two_leg_subpaths(trip: Trip) -> list[tuple[str, ...]]:
    return [trip.stations[:3], trip.stations[1:]] if len(trip.stations) == 4 else []


def _select_truck_base_trips(trips: list[Trip]) -> list[Trip]:
    ranked = sorted(
        trips,
        key=lambda t: (
            len(t.stations),
            t.by_hand,
            -t.freq,
            t.circuity,
            not t.wide,
            -t.wb,
            t.stations,
        ),
    )
    return ranked[:10] + [trip for trip in ranked[10:] if trip.wb > 0]


def _interleave(trips: list[Trip]) -> list[Trip]:
    top_trips = sorted(
        trips,
        key=lambda t: (
            len(t.stations),
            t.by_truck,
            -t.freq,
            t.circuity,
            -t.wb,
            t.stations,
        ),
    )[:8]
    widebody_trips = [trip for trip in trips if trip.wide and len(trip.stations) > 2]
    widebody_trips.sort(
        key=lambda t: (
            len(t.stations),
            t.by_truck,
            t.circuity,
            -t.wb,
            -t.freq,
            t.stations,
        )
    )
    frequent_trips = widebody_trips + [
        trip for trip in top_trips if len(trip.stations) > 2
    ]
    frequent_trips.sort(
        key=lambda t: (len(t.stations), t.by_truck, -t.freq, t.circuity)
    )
    candidates = [(1, trip) for trip in trips if len(trip.stations) == 2]
    candidates += zip((2, 4, 7, 8), frequent_trips, strict=False)
    candidates += zip(
        (3, 5, 6, 9, 10, 11, *range(19, 29)), widebody_trips, strict=False
    )
    return list(
        dict.fromkeys(
            trip for _, trip in sorted(candidates, key=lambda candidate: candidate[0])
        )
    )
