"""Incrementally maintain a table of strict paths and its change log as the schedule changes between runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import literal
from freightpaths.operators import network, path_deltas
from freightpaths.operators.geography import DetourLimits
from freightpaths.plans.backfill import lanes_as_of
from freightpaths.plans.run import Run
from freightpaths.runtime.joins import compact_partitions, union_by_name
from freightpaths.runtime.stage import materialize, store
from freightpaths.sources.inputs import Inputs
from freightpaths.sources.journal import Journal
from freightpaths.sources.versioned import DEFAULT_NUM_PARTITIONS, VersionedTable

_CHANGE_SCHEMA = "as_of date, origin string, dest string, route string, change string, stops int, distance double, wb_available int"


class PathStore:
    """The strict paths of the latest applied run, stored in ``base_dir`` with a change log of all runs.

    Only the schedule may change between runs. A directory built with different station data,
    circuity bands or rules is rejected, because its existing paths would not be recomputed.
    """

    def __init__(
        self,
        inputs: Inputs,
        config: RoutingConfig,
        base_dir: str,
        parts: int = DEFAULT_NUM_PARTITIONS,
    ) -> None:
        self._inputs = inputs
        self._config = config
        self._folder = base_dir
        self._parts = parts
        partition_expr = f"pmod(hash(origin), {parts})"
        self.chains = VersionedTable(
            inputs.spark, f"{base_dir}/chains", path_deltas.CHAIN_SCHEMA, partition_expr
        )
        self._log = Journal(inputs.spark, f"{base_dir}/changes", _CHANGE_SCHEMA)

    def paths(self) -> DataFrame:
        """Return the routes of the latest run, with their distance and wide-body availability."""
        return path_deltas.strict_routes(self.chains.read())

    def changes(self) -> DataFrame:
        """Return the routes added, removed, or with changed wide-body availability in each run (``as_of``)."""
        return self._log.read()

    def catch_up(self, run_dates: Sequence[date]) -> None:
        """Apply the runs after the last committed one, using the point-in-time lanes for each run date."""
        last_batch_id = self.chains.current().batch_id
        if pending_dates := sorted(
            {day for day in run_dates if day.toordinal() > last_batch_id}
        ):
            services = network.flight_services(
                lanes_as_of(self._inputs, self._config, pending_dates), ["as_of"]
            )
            edges = store(
                network.network_edges(
                    services, self._limits.geography, self._config, ["as_of"]
                )
            ).frame
            for day in pending_dates:
                self.apply(day, edges.where(f"as_of = {literal(day)}"))

    def apply(self, as_of: date, flight_edges: DataFrame) -> None:
        """Update the paths from one run's full set of flight edges. Runs no newer than the last commit are skipped.

        The change log is written before the table is committed atomically, so an interrupted run is safe to retry.
        """
        snapshot = self.chains.current()
        batch_id = as_of.toordinal()
        if batch_id <= snapshot.batch_id:
            return
        if snapshot.number and snapshot.marks != self._premises:
            raise ValueError(
                f"{self._folder} holds paths for other station data, bands or rules; use a new folder"
            )
        existing_chains = self.chains.read(version=snapshot)
        changed_edges = path_deltas.find_changed_edges(
            existing_chains, flight_edges, self._limits
        )
        if not changed_edges.rows:
            self.chains.replace(None, [], snapshot, batch_id, self._premises)
            return

        chain_updates = path_deltas.find_changed_chains(
            existing_chains, changed_edges, self._limits, self._config
        )
        changed = compact_partitions(
            materialize(chain_updates, parts=f"collect_set({self.chains.part_of})")
        )
        self._log.append(
            batch_id,
            path_deltas.path_changes(changed.frame).selectExpr(
                f"{literal(as_of)} AS as_of", "*"
            ),
        )
        partitions = set(changed.metrics["parts"])
        unchanged = self.chains.read(partitions, snapshot).join(
            changed.lookup("stations"), "stations", "left_anti"
        )
        merged = union_by_name(
            [unchanged, changed.frame.where(path_deltas.IS_ACTIVE)]
        ).select(*path_deltas.CHAIN_COLUMNS)
        self.chains.replace(merged, partitions, snapshot, batch_id, self._premises)

    @cached_property
    def _limits(self) -> DetourLimits:
        return Run(self._inputs, self._config).limits

    @cached_property
    def _premises(self) -> dict[str, int | str | None]:
        """A fingerprint of the stored paths' non-edge dependencies: settings, and station and band table checksums."""
        tables = {
            "stations": self._limits.geography.stations.frame,
            "bands": self._inputs.read("circuity_bands"),
        }
        checksums = {
            name: df.selectExpr("bit_xor(xxhash64(*))").first()[0]
            for name, df in tables.items()
        }
        return checksums | {
            "carrier": self._config.carrier,
            "home": self._config.home_country,
            "parts": self._parts,
        }
