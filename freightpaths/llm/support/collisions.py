"""Detection of hash keys shared by multiple owners, in data where most keys have a single owner."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import (
    Batches,
    mix64,
    pack_ragged,
    find_run_bounds,
    unpack_ragged,
)
from freightpaths.llm.support.tables import get_shuffle_partitions
from freightpaths.runtime.workspace import Workspace

#: Approximate number of entries a task holds in memory at once, on either side of the shuffle.
ENTRIES_PER_TASK = 1 << 20

# Entry states: no collision seen yet; the key is shared; the key is shared with a lower owner id.
_ALONE, _SHARED, _LATER = range(3)
_ENTRY_DTYPES = {
    "key": np.uint64,
    "owner": np.int64,
    "position": np.int32,
    "state": np.uint8,
}
_ROWS_PER_BATCH = 1 << 16


class KeyEntries(NamedTuple):
    """Hash keys with their owner ids and optional positions."""

    keys: np.ndarray
    owners: np.ndarray
    positions: np.ndarray | int = 0


def find_shared_keys(
    source: DataFrame,
    extract_entries: Callable[[Batches], Iterable[KeyEntries]],
    expected_entries: int,
) -> DataFrame:
    """Return entries whose key has multiple owners: ``key``, ``owner``, ``position`` and ``first`` (is lowest owner).

    ``extract_entries`` maps a source partition to entries; ``expected_entries`` estimates their total
    count. Entries are shuffled as packed arrays, one per target partition. To avoid skew from hot keys,
    each map task partitions only a key's lowest owner by key and spreads the rest across partitions.

    A retried map task must produce the same output, so the source needs a deterministic row order
    within partitions, as materialized or sorted data has. Duplicate entries may be returned more than once.
    """
    num_partitions = max(
        get_shuffle_partitions(source.sparkSession),
        ceil(expected_entries / ENTRIES_PER_TASK),
    )

    def partition_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for parts in _batch_entries(extract_entries(batches)):
            entries = _compare(parts)
            shuffle_keys = entries["key"].copy()
            later_idx = np.flatnonzero(entries["state"] == _LATER)
            shuffle_keys[later_idx] = _hash_entries(entries, later_idx)
            partition_ids = shuffle_keys % num_partitions
            order = np.argsort(
                partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
            )
            bounds = find_run_bounds(partition_ids[order])
            packed = {
                name: pack_ragged(values[order], bounds)
                for name, values in entries.items()
            }
            yield pa.record_batch(
                {"cell": partition_ids[order[bounds[:-1]]].astype(np.int32), **packed}
            )

    def reduce_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        parts = [
            [
                unpack_ragged(batch[name], dtype)[0]
                for name, dtype in _ENTRY_DTYPES.items()
            ]
            for batch in batches
        ]
        if parts:
            entries = _compare(parts)
            state = entries.pop("state")
            table = pa.table(
                {
                    **entries,
                    "key": entries["key"].view(np.int64),
                    "first": state == _SHARED,
                }
            )
            yield from table.filter(state != _ALONE).to_batches(_ROWS_PER_BATCH)

    return (
        source.mapInArrow(
            partition_entries,
            "cell int, key binary, owner binary, position binary, state binary",
        )
        .repartitionById(num_partitions, "cell")
        .mapInArrow(reduce_entries, "key long, owner long, position int, first boolean")
    )


def build_candidate_groups(work: Workspace, shared: DataFrame) -> DataFrame:
    """Return ``group`` and ``owner`` rows such that any two owners that share a key also share a group.

    The lowest owner id of each key is its leader.
    """
    entries = work.step(shared.select("key", "owner", "first"))
    leaders = entries.where("first").lookup("key", "owner AS leader")
    return merge_buckets_by_leader(
        work, entries.frame.join(leaders, "key").select("leader", "owner")
    )


def merge_buckets_by_leader(work: Workspace, buckets: DataFrame) -> DataFrame:
    """Merge buckets (``leader``, ``owner``) into groups (``group``, ``owner``) without splitting any bucket.

    Similar owners share many keys, so buckets with the same leader are merged into one group. That
    group is then merged into the lowest-id group containing its leader. Merging stops after this
    step because continuing transitively would chain unrelated owners into one giant group.
    """
    memberships = work.step(buckets.distinct()).frame
    min_leaders = work.step(
        memberships.groupBy("owner").agg(*exprs("min(leader) AS group"))
    )
    return (
        memberships.join(min_leaders.lookup("owner AS leader", "group"), "leader")
        .select("group", "owner")
        .distinct()
    )


def _batch_entries(
    entry_stream: Iterable[KeyEntries],
) -> Iterator[list[list[np.ndarray]]]:
    """Yield batches of about ``ENTRIES_PER_TASK`` entries, each a list of parts with one array per field."""
    parts, count = [], 0
    for entries in entry_stream:
        fields = np.broadcast_arrays(*entries, _ALONE)
        parts.append(
            [
                values.astype(dtype)
                for values, dtype in zip(fields, _ENTRY_DTYPES.values())
            ]
        )
        count += len(entries.keys)
        if count >= ENTRIES_PER_TASK:
            yield parts
            parts, count = [], 0
    if count:
        yield parts


def _compare(parts: list[list[np.ndarray]]) -> dict[str, np.ndarray]:
    """Sort entries by key, advance their states by comparing each key's owners, and deduplicate them."""
    order = np.argsort(np.concatenate([part[0] for part in parts]))
    entries = {
        name: np.concatenate(values)[order]
        for name, values in zip(_ENTRY_DTYPES, zip(*parts))
    }
    key = entries["key"]
    owner = entries["owner"]
    state = entries["state"]
    matches_next = np.append(key[1:] == key[:-1], False)
    repeated_idx = np.flatnonzero(matches_next | np.roll(matches_next, 1))
    bounds = find_run_bounds(key[repeated_idx])
    min_owner, max_owner = (
        np.repeat(reducer.reduceat(owner[repeated_idx], bounds[:-1]), np.diff(bounds))
        for reducer in (np.minimum, np.maximum)
    )
    observed_state = np.select(
        [owner[repeated_idx] > min_owner, max_owner > min_owner],
        [_LATER, _SHARED],
        _ALONE,
    )
    state[repeated_idx] = np.maximum(state[repeated_idx], observed_state)

    # Among duplicate entries, keep the one with the highest (most informative) state.
    repeated_idx = repeated_idx[np.argsort(state[repeated_idx], kind="stable")]
    duplicate_idx = repeated_idx[
        pd.Index(_hash_entries(entries, repeated_idx)).duplicated(keep="last")
    ]
    return {name: np.delete(values, duplicate_idx) for name, values in entries.items()}


def _hash_entries(entries: dict[str, np.ndarray], indices: np.ndarray) -> np.ndarray:
    key, owner, position = (
        entries[name][indices].astype(np.uint64)
        for name in ("key", "owner", "position")
    )
    return mix64(mix64(key + mix64(owner)) + position)
