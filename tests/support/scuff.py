"""Copy the sample tables with injected faults: nulls, duplicates, heavy skew, missing gateways and shuffled rows."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from freightpaths.sources.schemas import INPUTS

_NON_NULLABLE_COLUMNS = {"line_no", "line", "stage", "itinerary_id", "demand_id"}


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 11) -> None:
    """Copy each input table to ``target_dir`` with injected faults. Tables with ``line_no`` are only shuffled."""
    rng = random.Random(seed)
    for name in INPUTS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "itineraries":
            rows = list({row["itinerary_id"]: row for row in rows}.values())
        if name == "station_master":
            rows = _drop_alternate_gateways(rows)
        if "line_no" not in table.column_names:
            rows = [
                {
                    column: (
                        None
                        if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.01
                        else value
                    )
                    for column, value in row.items()
                }
                for row in rows
            ]
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _drop_alternate_gateways(station_rows: list[dict]) -> list[dict]:
    """Null the flag on every other gateway, so the gateway rule rejects more paths through busy stations."""
    dropped_codes = sorted(
        {row["code"].strip() for row in station_rows if row["gateway"] == "Y"}
    )[::2]
    return [
        row | {"gateway": None} if (row["code"] or "").strip() in dropped_codes else row
        for row in station_rows
    ]
