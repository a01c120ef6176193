"""Fixtures for the text operators."""

from __future__ import annotations

import pytest

from freightpaths.llm.support import bitmaps, collisions, tiles


@pytest.fixture
def tiny_limits(monkeypatch: pytest.MonkeyPatch, no_broadcast: None) -> None:
    """Lower the partitioning thresholds so that small inputs exercise the large-corpus code paths."""
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 12)
    monkeypatch.setattr(bitmaps, "BITMAP_BITS", 1024)
    monkeypatch.setattr(collisions, "ENTRIES_PER_TASK", 2000)
