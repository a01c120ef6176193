"""Compute which markets each candidate lane would serve, without storing or shuffling a row per lane-market pair.

A lane serves markets that share its origin or its destination. The pairs are therefore grouped into one small
lane-by-market coverage matrix per station and side (pickup or delivery), and lanes are ranked within each matrix first.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightpaths.functions.expressions import exprs
from freightpaths.functions.routes import MARKET_KEY, market_rank
from freightpaths.runtime.stage import store

LANE_KEY = ["lane_origin", "lane_dest"]

_SIDE_KEY = ["station", "is_pickup"]
_SIDE_SCHEMA = "station string, is_pickup boolean"
_LANE_SCHEMA = "lane_origin string, lane_dest string, driven double"


def build_coverage_matrices(lane_markets: DataFrame) -> DataFrame:
    """Aggregate lane-market pairs into one row per station and side, with ``lanes``, ``far_ends`` and their ``matrix``."""
    keys = [*_SIDE_KEY, *LANE_KEY, "driven"]

    def compress_far_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lanes = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([("far", "list")])
            )
            blobs = [
                zlib.compress(json.dumps(codes.tolist()).encode(), 1)
                for codes in lanes["far_list"].to_numpy()
            ]
            yield from lanes.select(keys).append_column(
                "packed", pa.array(blobs, pa.binary())
            ).to_batches()

    def build_matrix(group: pa.Table) -> pa.Table:
        lane_index: dict[tuple, int] = {}
        rows = [
            lane_index.setdefault(tuple(lane.values()), len(lane_index))
            for lane in group.select(keys[2:]).to_pylist()
        ]
        far_ends = [
            pa.array(json.loads(zlib.decompress(blob)), pa.string())
            for blob in group["packed"].to_pylist()
        ]
        encoded = pa.concat_arrays(far_ends).dictionary_encode()
        matrix = np.zeros((len(lane_index), len(encoded.dictionary)), np.uint8)
        np.add.at(
            matrix,
            (
                np.repeat(rows, [len(codes) for codes in far_ends]),
                encoded.indices.to_numpy(),
            ),
            np.uint8(1),
        )
        labels = {
            "lanes": [dict(zip(keys[2:], lane)) for lane in lane_index],
            "far_ends": encoded.dictionary.to_pylist(),
        }
        group_key = {name: group[name][0].as_py() for name in _SIDE_KEY}
        return pa.Table.from_pylist(
            [{**group_key, **labels, "matrix": zlib.compress(matrix, 1)}], arrow_schema
        )

    keyed_pairs = lane_markets.selectExpr(
        "*", "origin = lane_origin AS is_pickup"
    ).selectExpr(
        "IF(is_pickup, origin, dest) AS station",
        *keys[1:],
        "IF(is_pickup, dest, origin) AS far",
    )
    compressed = keyed_pairs.mapInArrow(
        compress_far_ends, f"{_SIDE_SCHEMA}, {_LANE_SCHEMA}, packed binary"
    )
    schema = f"{_SIDE_SCHEMA}, lanes array<struct<{_LANE_SCHEMA}>>, far_ends array<string>, matrix binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return store(
        compressed.groupBy(*_SIDE_KEY).applyInArrow(build_matrix, schema)
    ).frame


class RemainingCoverage:
    """Coverage matrices excluding ``served_markets``. ``lanes`` has a row per lane and side that still covers a market."""

    def __init__(self, matrices: DataFrame, served_markets: DataFrame) -> None:
        def count_markets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for side, matrix in _iter_remaining_matrices(batches):
                counts = matrix.sum(axis=1, dtype=np.int64)
                (rows,) = counts.nonzero()
                lanes = side["lanes"].flatten().take(rows).flatten()
                yield pa.record_batch(
                    [
                        *side.select(_SIDE_KEY).take(0 * rows).columns,
                        *lanes,
                        rows,
                        counts[rows],
                    ],
                    columns,
                )

        endpoints = served_markets.selectExpr(
            "stack(2, origin, true, dest, dest, false, origin) AS (station, is_pickup, far)"
        )
        served_by_side = endpoints.groupBy(*_SIDE_KEY).agg(
            *exprs("collect_list(far) AS taken")
        )
        self._offers = store(matrices.join(served_by_side, _SIDE_KEY, "left")).frame
        columns = [*_SIDE_KEY, *LANE_KEY, "driven", "row", "markets"]
        schema = f"{_SIDE_SCHEMA}, {_LANE_SCHEMA}, row long, markets long"
        self.lanes = store(self._offers.mapInArrow(count_markets, schema)).frame

    def credit_once(self, lanes: DataFrame) -> DataFrame:
        """Assign each market covered by ``lanes`` to the one covering lane with the fewest miles per market."""

        def assign_markets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for side, matrix in _iter_remaining_matrices(batches):
                ranked = side["ranked"].flatten()
                coverage_mask = matrix[ranked.field("row").to_numpy()] > 0
                (covered_indices,) = coverage_mask.any(axis=0).nonzero()
                endpoints = [
                    side["station"].take(0 * covered_indices),
                    side["far_ends"].flatten().take(covered_indices),
                ]
                best_lanes = ranked.take(
                    coverage_mask.argmax(axis=0)[covered_indices]
                ).flatten()[:-1]
                yield pa.record_batch(
                    [
                        *(
                            endpoints
                            if side["is_pickup"][0].as_py()
                            else endpoints[::-1]
                        ),
                        *best_lanes,
                    ],
                    columns,
                )

        lane_window = "OVER (PARTITION BY lane_origin, lane_dest)"
        rankings = (
            lanes.selectExpr(
                "*", f"min(driven) {lane_window} / sum(markets) {lane_window} AS cost"
            )
            .groupBy(*_SIDE_KEY)
            .agg(
                *exprs(
                    "sort_array(collect_list(struct(cost, lane_origin, lane_dest, driven, row))) AS ranked"
                )
            )
        )
        columns = [*MARKET_KEY, "cost", *LANE_KEY, "driven"]
        return (
            self._offers.drop("lanes")
            .join(rankings, _SIDE_KEY)
            .mapInArrow(
                assign_markets,
                f"origin string, dest string, cost double, {_LANE_SCHEMA}",
            )
            .selectExpr("*", f"{market_rank('cost, lane_origin, lane_dest')} AS place")
            .where("place = 1")
            .select(*MARKET_KEY, *LANE_KEY, "driven")
        )


def _iter_remaining_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each station side as a single-row batch, along with its matrix with already served markets zeroed out."""
    for side in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        is_unserved = pc.invert(
            pc.is_in(side["far_ends"].flatten(), side["taken"].flatten())
        )
        matrix = np.frombuffer(
            zlib.decompress(side["matrix"][0].as_py()), np.uint8
        ).reshape(-1, len(is_unserved))
        yield side, matrix * is_unserved.to_numpy(zero_copy_only=False)
