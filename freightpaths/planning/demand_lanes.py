"""New truck lanes, picked one at a time for the most unserved demand per road mile.

Trucks do not change which flight paths they may extend. So the *ways* in which new lanes could
serve each market are listed once: a way needs a lane before the flights, one after them, or both.

A pick lowers the gain of the lanes that serve the same markets, and raises that of the lanes that
it completes a way with. Yet a job per pick would be slow. Each pass therefore takes a guess at the
next picks, and works out every lane's exact gain after each step of that guess. The picks hold as
far as the guess proves right, and one further; the gains then give a better guess.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.text import strip
from freightpaths.operators.geography import DetourLimits
from freightpaths.operators.network import network_edges, truck_services
from freightpaths.operators.trucks import with_flown_legs
from freightpaths.runtime.joins import fan_out_join, union_by_name
from freightpaths.runtime.stage import Stage, materialize, store
from freightpaths.sources.files import create_literal_df

#: The most picks that one pass can confirm, and the most lanes whose gains it reads back. Neither changes the result.
PICKS_PER_PASS, LANES_PER_PASS = 128, 1024

_LANE = "struct<origin: string, dest: string, miles: int>"
_PICK_SCHEMA = "pick_no int, origin string, dest string, miles int, markets_gained bigint, gain_kg bigint"
_NEVER = 1 << 30
# Flight paths this close to the shortest may still come out shorter when their legs are added to a truck's.
_MILES_TOLERANCE = 1e-6


class Lane(NamedTuple):
    """A lane that could be opened, and its cost."""

    origin: str
    dest: str
    miles: int


class MarginalGain(NamedTuple):
    """What a lane would newly serve once so many steps of a guess are taken."""

    step: int
    markets: int
    kg: int


@dataclass(frozen=True)
class LaneCandidate:
    """A lane with its gain at each step at which that changes."""

    lane: Lane
    gains: Sequence[MarginalGain]

    def gain(self, step: int) -> MarginalGain:
        """The gain after so many steps."""
        known = bisect_right(self.gains, step, key=lambda gain: gain.step)
        return self.gains[known - 1] if known else MarginalGain(step, 0, 0)

    def place(self, step: int) -> tuple[Fraction, Lane]:
        """Sorts the best lane after so many steps first: by kilograms per mile, then by name."""
        return Fraction(-self.gain(step).kg, self.lane.miles), self.lane


def unserved_demand(freight_demand: DataFrame, guide: DataFrame) -> DataFrame:
    """The ``kg`` of complete consignments in each market that the guide lacks."""
    return (
        freight_demand.dropna()
        .where("weight_kg > 0")
        .groupBy(*exprs(*(f"trim({end}) AS {end}" for end in MARKET_KEY)))
        .agg(*exprs("sum(weight_kg) AS kg"))
        .join(guide, MARKET_KEY, "left_anti")
    )


def candidate_edges(
    road_distances: DataFrame,
    truck_edges: Stage,
    limits: DetourLimits,
    config: RoutingConfig,
) -> DataFrame:
    """The truck edges that could be opened over land, each with the cheapest ``lane`` that was measured for it."""
    offers = materialize(
        road_distances.where("miles > 0 AND sea_crossing = 'N'")
        .selectExpr("struct(trim(origin) AS origin, trim(dest) AS dest, miles) AS lane")
        .groupBy(*exprs(*(f"{strip(f'lane.{end}')} AS {end}" for end in MARKET_KEY)))
        .agg(*exprs("min_by(lane, struct(lane.miles, lane)) AS lane"))
        .join(truck_edges.lookup(*MARKET_KEY), MARKET_KEY, "left_anti")
    )
    return network_edges(
        truck_services(offers.frame, config), limits.geography, config
    ).join(offers.lookup(), MARKET_KEY)


def find_coverage_options(
    demand: DataFrame,
    base: DataFrame,
    flight_edges: Stage,
    trucks: DataFrame,
    limits: DetourLimits,
) -> DataFrame:
    """Each market of ``demand`` with each choice of new lanes that would give it a truck path within its limit.

    ``trucks`` holds the running edges, whose ``lane`` is null, and the candidates. ``pickup`` and
    ``delivery`` are null where a way needs no new lane at that end.
    """
    legs = [f"leg_{leg}_distance" for leg in (1, 2, 3)]
    length = " + ".join(f"coalesce({leg}, 0)" for leg in legs)
    flown = materialize(
        with_flown_legs(base, flight_edges)
        .selectExpr(
            "*", f"{length} - min({length}) OVER (PARTITION BY origin, dest) AS excess"
        )
        .where(f"excess <= {_MILES_TOLERANCE}")
        .selectExpr("origin AS pickup_airport", "dest AS delivery_airport", *legs)
    )
    trucks = materialize(trucks).frame
    ways = limits.measure(demand).where("max_circuity IS NOT NULL")
    for side, end, airport in (
        ("pickup", "origin", "dest"),
        ("delivery", "dest", "origin"),
    ):
        markets = materialize(ways)
        drives = materialize(
            trucks.where(f"{airport}_open")
            .selectExpr(
                end,
                f"{airport} AS {side}_airport",
                f"distance AS {side}_distance",
                f"lane AS {side}",
            )
            .join(flown.lookup(f"{side}_airport"), f"{side}_airport", "left_semi")
        )
        by_air = markets.frame.selectExpr(
            "*", f"{end} AS {side}_airport", f"0D AS {side}_distance"
        )
        ways = union_by_name([by_air, fan_out_join(markets, drives, [end])])
    return (
        ways.join(flown.lookup(), ["pickup_airport", "delivery_airport"])
        .where(
            f"(pickup_distance + {length} + delivery_distance) / gcd <= max_circuity"
        )
        .where("pickup IS NOT NULL OR delivery IS NOT NULL")
        .selectExpr(*MARKET_KEY, "kg", "pickup", "nullif(delivery, pickup) AS delivery")
    )


def select_lanes_greedily(ways: DataFrame, budget_miles: int) -> DataFrame:
    """The lanes in the order of picking, until none that gains anything fits what is left of the budget.

    Each pick has the greatest ``gain_kg`` per mile given all picks before it, compared exactly,
    and ties go to the least origin and dest.
    """
    ways = store(ways).frame
    picks: dict[Lane, MarginalGain] = {}
    guess: list[Lane] = []
    while prospects := _prospects(ways, list(picks), guess, budget_miles):
        confirmed = dict(_confirm_picks(prospects, guess, budget_miles))
        picks |= confirmed
        budget_miles -= sum(lane.miles for lane in confirmed)
        # Without a guess, the first prospect is sure to be the next pick.
        guess = (
            _predict_next_picks(prospects, guess, list(confirmed), budget_miles)
            if confirmed
            else []
        )
    rows = [
        (number, *lane, gain.markets, gain.kg)
        for number, (lane, gain) in enumerate(picks.items(), 1)
    ]
    return create_literal_df(ways.sparkSession, rows, _PICK_SCHEMA)


def _prospects(
    ways: DataFrame, picked: Sequence[Lane], guess: Sequence[Lane], budget_miles: int
) -> list[LaneCandidate]:
    """The affordable lanes that get furthest in gain per mile at any step of the guess, best first.

    A market counts for a lane from the step at which the rest of some way is open, until the step
    at which all of some way is.
    """
    # Every lane costs a mile at least, so the budget bounds this list.
    timed = [(*lane, 0) for lane in picked] + [
        (*lane, step) for step, lane in enumerate(guess, 1)
    ]
    opening = create_literal_df(
        ways.sparkSession, timed, "origin string, dest string, miles int, step int"
    )
    for side in ("pickup", "delivery"):
        steps = opening.selectExpr(
            f"CAST(struct(origin, dest, miles) AS {_LANE}) AS {side}", "step"
        )
        opens = f"IF({side} IS NULL, 0, coalesce(step, {_NEVER})) AS {side}_step"
        ways = ways.join(steps, side, "left").selectExpr("* EXCEPT (step)", opens)

    changes = (
        ways.selectExpr(
            "*",
            "min(greatest(pickup_step, delivery_step)) OVER (PARTITION BY origin, dest) AS served",
        )
        .selectExpr(
            "*",
            "stack(2, pickup, delivery_step, delivery, pickup_step) AS (lane, ready)",
        )
        .where(f"ready < served AND lane.miles <= {budget_miles}")
        .groupBy(*MARKET_KEY, "kg", "served", "lane")
        .agg(*exprs("min(ready) AS ready"))
        .selectExpr(
            "lane",
            "stack(2, ready, 1L, kg, served, -1L, -kg) AS (step, markets, weight)",
        )
        .where(f"step < {_NEVER}")
        .groupBy("lane", "step")
        .agg(*exprs("sum(markets) AS markets", "sum(weight) AS kg"))
    )
    so_far = (
        f"sum({name}) OVER (PARTITION BY lane ORDER BY step) AS {name}"
        for name in ("markets", "kg")
    )
    # Two fractions with denominators below 2^31 that differ do so within 62 binary places.
    remainder = "CAST(peak % lane.miles AS decimal(10, 0))"
    whole, fraction = exprs(
        "peak DIV lane.miles", f"{remainder} * {1 << 62} DIV lane.miles"
    )
    best = (
        changes.selectExpr("lane", "step", *so_far)
        .groupBy("lane")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(step, markets, kg))) AS gains",
                "max(kg) AS peak",
            )
        )
        .orderBy(whole.desc(), fraction.desc(), "lane")
        .take(LANES_PER_PASS)
    )
    return [
        LaneCandidate(Lane(*row.lane), [MarginalGain(*gain) for gain in row.gains])
        for row in best
    ]


def _confirm_picks(
    prospects: Sequence[LaneCandidate], guess: Sequence[Lane], budget_miles: int
) -> Iterator[tuple[Lane, MarginalGain]]:
    """The best lane at each step, while the steps before were guessed right and no lane left out could be better."""
    last = prospects[-1]
    others_behind = (
        min(last.place(gain.step) for gain in last.gains)
        if len(prospects) == LANES_PER_PASS
        else None
    )
    for step, guessed in enumerate([*guess, None]):
        gaining = (
            one
            for one in prospects
            if one.lane.miles <= budget_miles and one.gain(step).kg
        )
        best = min(gaining, key=lambda one: one.place(step), default=None)
        if best is None or (others_behind and best.place(step) > others_behind):
            return
        yield best.lane, best.gain(step)
        if best.lane != guessed:
            return
        budget_miles -= best.lane.miles


def _predict_next_picks(
    prospects: Sequence[LaneCandidate],
    guess: Sequence[Lane],
    confirmed: Sequence[Lane],
    budget_miles: int,
) -> list[Lane]:
    """The picks after the confirmed ones, supposing that lanes affect each other in any order as they did in the guess.

    Lanes that no longer fit fill up the list, so that the next pass shows their effects too.
    """
    effects: dict[Lane, dict[Lane, int]] = defaultdict(dict)
    for one in prospects:
        for step, _, kg in one.gains:
            if step and (cause := guess[step - 1]) != one.lane:
                effects[cause][one.lane] = effects[one.lane][cause] = (
                    kg - one.gain(step - 1).kg
                )
    expected = {one.lane: one.gain(0).kg for one in prospects}

    def pick(lane: Lane) -> Lane:
        del expected[lane]
        for other in effects[lane].keys() & expected.keys():
            expected[other] += effects[lane][other]
        return lane

    lanes = list(map(pick, confirmed))
    while expected and len(lanes) < len(confirmed) + PICKS_PER_PASS - 1:
        lanes.append(
            pick(
                min(
                    expected,
                    key=lambda one: (
                        one.miles > budget_miles,
                        -expected[one] / one.miles,
                        one,
                    ),
                )
            )
        )
        budget_miles -= lanes[-1].miles
    return lanes[len(confirmed) :]
