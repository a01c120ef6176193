"""Pairwise comparison within candidate groups, in tiles of bounded size.

Most groups fit in one tile. Larger groups are split into blocks, and each pair of blocks forms a
tile. A tile emits one row per linked member rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import (
    Batches,
    column_to_numpy,
    list_to_ragged,
    unpack_ragged,
    rebatch_by_key,
)
from freightpaths.llm.support.bitmaps import TokenBitmaps
from freightpaths.llm.support.components import connected_components
from freightpaths.llm.support.prefixes import split_groups_by_prefix
from freightpaths.llm.support.tables import get_shuffle_partitions
from freightpaths.runtime.stage import Stage
from freightpaths.runtime.workspace import Workspace

#: Upper bounds on the average number of members and tokens per block.
BLOCK_MEMBERS = 2048
BLOCK_TOKENS = 1 << 20

_TILE_KEY = ["group", "low_block", "high_block"]

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass
class Tile:
    """Token sets to compare: ``left`` against ``right``, or against itself if ``right`` is None.

    ``root`` is a union-find array mapping each member to the lowest index in its current component.
    """

    sets: TokenBitmaps
    left: np.ndarray
    right: np.ndarray | None
    root: np.ndarray

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each linked pair."""
        while (disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[disjoint]]
            right = self.root[right[disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents


FindLinks = Callable[[Tile], Iterable[Pairs]]


def assign_member_blocks(
    workspace: Workspace, members: DataFrame
) -> tuple[DataFrame, int]:
    """Aggregate to one row per node, with its groups and their block counts in ``places``.

    ``members`` has ``group``, ``node``, ``size`` and any other node attributes. Also returns the
    maximum number of blocks in any group.
    """
    members = workspace.step(members).frame
    blocks_expr = _block_count_expr("count(*)", "sum(size)", "max(size)")
    large_groups = workspace.step(
        members.groupBy("group")
        .agg(*exprs(f"{blocks_expr} AS blocks"))
        .where("blocks > 1"),
        most="coalesce(max(blocks), 1)",
    )
    assigned_df = (
        members.join(large_groups.lookup(), "group", "left")
        .groupBy(*members.drop("group", "size").columns)
        .agg(
            *exprs(
                "array_sort(collect_list(struct(group, coalesce(blocks, 1) AS blocks))) AS places"
            )
        )
    )
    return assigned_df, large_groups.metrics["most"]


def count_links(sets_df: DataFrame, find_links: FindLinks) -> DataFrame:
    """Run ``find_links`` on every tile of ``sets_df``, which has ``node``, ``copies``, ``tokens`` and ``places``.

    Returns one row per linked member of each tile: its ``node``, a ``root`` it is connected to, and
    ``links``, the sum of its neighbours' ``copies``. A pair that shares several groups is counted only
    in the first. Like the number of links, the cost is quadratic in a group's block count.
    """
    return _compare(
        _explode_to_blocks(sets_df, count_once=True),
        "sequence(0, blocks - 1)",
        find_links,
    )


def connect(
    workspace: Workspace,
    sets_df: DataFrame,
    find_links: FindLinks,
    max_blocks: int,
    threshold: Fraction,
) -> Stage:
    """Return the ``component`` of each linked ``node``, skipping tiles that cannot merge any components.

    Each block is first compared only with itself and its neighbours in a binary tree of blocks, which
    merges a large cluster of near-duplicates in linear time. Groups that still span several components
    are split by their members' rarest tokens (prefix filtering), which keeps every pair that meets the
    Jaccard ``threshold``. In each subgroup, only members outside the largest component are compared
    with all others.
    """
    if max_blocks <= 2:
        links_df = _compare(
            _explode_to_blocks(sets_df, count_once=False),
            "sequence(0, blocks - 1)",
            find_links,
        )
        return connected_components(workspace, workspace.step(links_df).frame)

    sets_df = workspace.step(sets_df).frame
    members = _explode_to_blocks(sets_df, count_once=False)
    neighbours_expr = "filter(array_distinct(array(block, block DIV 2, 2 * block, 2 * block + 1)), other -> other < blocks)"
    components = connected_components(
        workspace, workspace.step(_compare(members, neighbours_expr, find_links)).frame
    )

    def with_component(nodes_df: DataFrame) -> DataFrame:
        joined_df = nodes_df.join(components.lookup(), "node", "left")
        return joined_df.selectExpr(
            "* EXCEPT (component)", "coalesce(component, node) AS component"
        )

    members = with_component(
        members.where("blocks > 2").select("group", "blocks", "block", "node", "tokens")
    )
    disconnected_groups = workspace.step(
        members.groupBy("group")
        .agg(*exprs("min(component) < max(component) AS split"))
        .where("split")
    )
    if not disconnected_groups.rows:
        return components
    subgroups = workspace.step(
        split_groups_by_prefix(
            workspace,
            members.join(disconnected_groups.lookup("group"), "group"),
            threshold,
        )
    )
    if not subgroups.rows:
        return components
    candidates_df = workspace.step(
        with_component(
            sets_df.select("node", "tokens").join(subgroups.lookup(), "node")
        )
    ).frame
    remaining_links_df = _compare_remaining_members(
        workspace, candidates_df, find_links
    )
    return connected_components(
        workspace,
        workspace.step(
            remaining_links_df.select("node", "root").union(components.frame)
        ).frame,
    )


def _compare_remaining_members(
    workspace: Workspace, members: DataFrame, find_links: FindLinks
) -> DataFrame:
    """Compare the members outside their group's largest component with each other and with that component."""
    agg_exprs = ("sum(count) AS count", "sum(size) AS size", "max(largest) AS largest")
    block_layout = workspace.step(
        members.selectExpr(
            "*", "1 AS count", "length(tokens) DIV 8 AS size", "size AS largest"
        )
        .groupBy("group", "component")
        .agg(*exprs(*agg_exprs))
        .groupBy("group")
        .agg(*exprs("max(struct(count, size, component)) AS main", *agg_exprs))
        .where("main.count < count")
        .selectExpr(
            "group",
            "main.component AS main_component",
            f"{_block_count_expr('main.count', 'main.size', 'largest')} AS blocks",
            f"{_block_count_expr('count - main.count', 'size - main.size', 'largest')} AS stray_blocks",
        )
    )
    # Members outside the largest component go into separate blocks with negative IDs.
    block_expr = "IF(component = main_component, pmod(xxhash64(node), blocks), -1 - pmod(xxhash64(node), stray_blocks))"
    assigned_df = members.join(block_layout.lookup(), "group").selectExpr(
        "*",
        f"{block_expr} AS block",
        "1L AS copies",
        "CAST(array() AS array<long>) AS earlier_groups",
    )
    return _compare(
        assigned_df, "sequence(-stray_blocks, IF(block < 0, blocks, 0) - 1)", find_links
    )


def _block_count_expr(members: str, tokens: str, max_set_size: str) -> str:
    return f"int(ceil(greatest(({members}) / {BLOCK_MEMBERS}, ({tokens}) / greatest({BLOCK_TOKENS}, {max_set_size}))))"


def _explode_to_blocks(sets_df: DataFrame, count_once: bool) -> DataFrame:
    return sets_df.selectExpr("*", "posexplode(places) AS (rank, place)").selectExpr(
        "place.*",
        "pmod(xxhash64(node), place.blocks) AS block",
        "node",
        "tokens",
        "copies" if count_once else "1L AS copies",
        f"slice(places.group, 1, {'rank' if count_once else 0}) AS earlier_groups",
    )


def _compare(members: DataFrame, partners: str, find_links: FindLinks) -> DataFrame:
    """Compare each block with those in the array expression ``partners``. The pairing must be symmetric."""

    def compare_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tile_bounds in rebatch_by_key(batches, *_TILE_KEY):
            node, copies, side = (
                column_to_numpy(batch, name) for name in ("node", "copies", "side")
            )
            tokens = unpack_ragged(batch["tokens"], np.uint64)
            earlier_groups = list_to_ragged(batch["earlier_groups"])
            root = node.copy()
            links = np.zeros(len(node), np.int64)
            for start, stop in pairwise(tile_bounds.tolist()):
                tile_slice = slice(start, stop)
                tile = _build_tile(
                    _build_bitmaps(*tokens, start, stop), side[tile_slice]
                )
                earlier_bitmaps = (
                    _build_bitmaps(*earlier_groups, start, stop)
                    if earlier_groups[1][stop] > earlier_groups[1][start]
                    else None
                )
                for left, right in find_links(tile) if tile else ():
                    if earlier_bitmaps:
                        is_new_pair = earlier_bitmaps.overlap(left, right) == 0
                        left = left[is_new_pair]
                        right = right[is_new_pair]
                    tile.connect(left, right)
                    np.add.at(links[tile_slice], left, copies[tile_slice][right])
                    np.add.at(links[tile_slice], right, copies[tile_slice][left])
                    root[tile_slice] = node[tile_slice][tile.root]
            yield pa.record_batch({"node": node, "root": root, "links": links}).filter(
                links > 0
            )

    return (
        members.selectExpr("*", f"explode({partners}) AS partner")
        .selectExpr(
            "group",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "int(sign(block - partner)) AS side",
            "node",
            "copies",
            "tokens",
            "earlier_groups",
        )
        .repartition(get_shuffle_partitions(members.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
        .mapInArrow(compare_tiles, "node long, root long, links long")
    )


def _build_bitmaps(
    values: np.ndarray, bounds: np.ndarray, start: int, stop: int
) -> TokenBitmaps:
    return TokenBitmaps(
        values[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start]
    )


def _build_tile(sets: TokenBitmaps, side: np.ndarray) -> Tile | None:
    """Build a tile, or return None if either of its two blocks is empty."""
    members = np.arange(len(side))
    if side[0] == 0:
        return Tile(sets, members, None, members.copy())
    left, right = members[side < 0], members[side > 0]
    return Tile(sets, left, right, members) if len(left) and len(right) else None
