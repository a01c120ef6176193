"""Normalize chat records in different JSON layouts to canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Each new
fingerprint is resolved once to the declared layout that matches the most paths, and that layout's
rules convert all records with the fingerprint. Supporting a new source only requires declaring a layout.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from freightpaths.functions.expressions import exprs
from freightpaths.llm.support.arrays import Batches, rebatch_by_text_size

Turn = tuple[str, str]


@dataclass(frozen=True)
class FixedRoleTurn:
    """Rule that builds one turn with a fixed role by joining the values at ``paths`` with blank lines.

    The first path is required unless the turn is ``optional``. Optional turns with no text are skipped.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    @property
    def required(self) -> set[str]:
        """The paths that a record must have."""
        return set() if self.optional else {self.paths[0]}

    def turns(self, record: Any) -> Iterator[Turn]:
        """Yield the turn unless it is optional and empty."""
        text = _extract_text(record, self.paths)
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class RepeatedTurns:
    """Rule that builds one turn per object at path ``at`` (empty for the record root). ``names`` renames roles."""

    at: str
    role: str
    texts: Sequence[str]
    names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        """All paths that the rule reads."""
        return [
            f"{self.at}.{path}".removeprefix(".") for path in (self.role, *self.texts)
        ]

    @property
    def required(self) -> set[str]:
        """The paths that a record must have."""
        return set(self.paths[:2])

    def turns(self, record: Any) -> Iterator[Turn]:
        """Yield the turns in list order."""
        for item in _extract_values(record, self.at):
            role = _extract_text(item, [self.role])
            yield self.names.get(role, role), _extract_text(item, self.texts)


Layouts = Mapping[str, Sequence[FixedRoleTurn | RepeatedTurns]]

_SYSTEM_TURN = FixedRoleTurn("system", ["system", "system_prompt"], optional=True)

#: Common layouts in public instruction and chat datasets.
LAYOUTS: Layouts = {
    "turn": [RepeatedTurns("", "role", ["text"])],
    "message": [RepeatedTurns("", "role", ["content", "content[].text"])],
    "messages": [
        _SYSTEM_TURN,
        RepeatedTurns("messages[]", "role", ["content", "content[].text"]),
    ],
    "speakers": [
        _SYSTEM_TURN,
        RepeatedTurns(
            "conversations[]", "from", ["value"], {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["instruction", "input", "context"]),
        FixedRoleTurn("assistant", ["output", "response"], optional=True),
    ],
    "prompt": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["prompt"]),
        FixedRoleTurn("assistant", ["completion", "response"], optional=True),
    ],
    "question": [
        _SYSTEM_TURN,
        FixedRoleTurn("user", ["question"]),
        FixedRoleTurn("assistant", ["answer", "response"], optional=True),
    ],
}

_CONVERTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "position": pa.int64(),
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


def convert_records(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse each JSON ``record`` into ``fingerprint``, ``layout`` and ``turns``, keeping ``conv_id`` and ``position``.

    A conversation may span one or more records, ordered by ``position``. Null roles and texts become
    empty strings. A record that matches no layout has a null layout and no turns; null or invalid JSON
    also has a null fingerprint. Ties between layouts go to the first one declared. Other columns
    are ignored, and no shuffle is required.
    """

    def convert_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4096)
        def resolve_layout(schema: _RecordSchema) -> str | None:
            return _select_best_layout(schema.paths, layouts)

        def convert_record(
            raw_json: str | None,
        ) -> tuple[str | None, str | None, list[Turn]]:
            try:
                record = json.loads(raw_json or "")
                schema = _RecordSchema.of(record)
            except (ValueError, RecursionError):
                return None, None, []
            layout_name = resolve_layout(schema)
            return (
                schema.fingerprint,
                layout_name,
                [
                    turn
                    for rule in layouts.get(layout_name, ())
                    for turn in rule.turns(record)
                ],
            )

        for batch in rebatch_by_text_size(batches):
            converted_columns = map(
                list, zip(*map(convert_record, batch["text"].to_pylist()))
            )
            yield pa.record_batch(
                [batch["conv_id"], batch["position"], *converted_columns],
                _CONVERTED_SCHEMA,
            )

    input_df = records.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(position) AS position",
        "string(record) AS text",
    )
    return input_df.mapInArrow(convert_batches, from_arrow_schema(_CONVERTED_SCHEMA))


def explode_turns(converted: DataFrame) -> DataFrame:
    """Return one row per turn: ``conv_id``, record ``position``, ``index`` within the record, ``role`` and ``text``."""
    exploded_df = converted.selectExpr(
        "conv_id", "position", "posexplode(turns) AS (index, turn)"
    )
    return exploded_df.select("conv_id", "position", "index", "turn.*")


def summarize_layouts(converted: DataFrame) -> DataFrame:
    """Count records and turns per fingerprint, with an example id. A null layout marks a schema that needs one declared."""
    return converted.groupBy("fingerprint", "layout").agg(
        *exprs(
            "count(*) AS records",
            "sum(size(turns)) AS turns",
            "min(conv_id) AS example_conv_id",
        )
    )


@dataclass(frozen=True)
class _RecordSchema:
    """A record's field paths. Equality and hashing use only the fingerprint."""

    fingerprint: str
    paths: set[str] = field(compare=False)

    @classmethod
    def of(cls, record: Any) -> _RecordSchema:
        paths = set(_iter_field_paths(record, ""))
        return cls(
            xxhash.xxh3_64_hexdigest("\0".join(sorted(paths)).encode(errors="replace")),
            paths,
        )


def _iter_field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _select_best_layout(paths: set[str], layouts: Layouts) -> str | None:
    match_counts = {
        name: sum(path in paths for rule in rules for path in rule.paths)
        for name, rules in layouts.items()
        if all(rule.required <= paths for rule in rules)
    }
    return max(match_counts, key=match_counts.get, default=None)


def _extract_values(record: Any, path: str) -> list[Any]:
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_text(record: Any, paths: Sequence[str]) -> str:
    """Join the strings and numbers at ``paths``. Unpaired surrogates, which JSON allows, become question marks."""
    values = (
        value
        for path in paths
        for value in _extract_values(record, path)
        if isinstance(value, str | int | float)
    )
    texts = (value if isinstance(value, str) else json.dumps(value) for value in values)
    return "\n\n".join(filter(None, texts)).encode(errors="replace").decode()
