"""Track route priorities across published guides as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightpaths.functions.expressions import literal
from freightpaths.functions.routes import ROUTE_KEY
from freightpaths.operators.published import deduplicate_guide_routes
from freightpaths.runtime.joins import union_by_name
from freightpaths.runtime.stage import materialize
from freightpaths.sources.versioned import VersionedTable

_SCHEMA = "origin string, dest string, route string, priority int, valid_from date, valid_to date"

# Open versions share one partition; closed versions are partitioned by their end date.
_OPEN_PARTITION = 0
_PARTITION_EXPR = f"coalesce(year(valid_to) * 10000 + month(valid_to) * 100 + day(valid_to), {_OPEN_PARTITION})"


class GuideHistory:
    """The history table at ``path``. Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _SCHEMA, _PARTITION_EXPR)

    def read(self) -> DataFrame:
        """Return all versions. Open versions have a null ``valid_to``."""
        return self.table.read()

    def as_of(self, day: date) -> DataFrame:
        """Return the versions that were valid on ``day``."""
        return self.read().where(
            f"valid_from <= {literal(day)} AND (valid_to IS NULL OR valid_to > {literal(day)})"
        )

    def merge(self, guide: DataFrame, effective_date: date) -> None:
        """Merge the guide so that its routes and priorities are the open versions from ``effective_date`` onward.

        The merge commits atomically and never rewrites versions closed on earlier dates. Merging the
        same guide again is a no-op, and merging a different guide for the same date corrects that date.
        """
        snapshot = self.table.current()
        date_sql = literal(effective_date)
        closed_partition = int(f"{effective_date:%Y%m%d}")
        routes = deduplicate_guide_routes(guide.where("priority IS NOT NULL"))
        diff = materialize(
            self.table.read([_OPEN_PARTITION], snapshot)
            .join(
                routes.selectExpr(*ROUTE_KEY, "priority AS new_priority"),
                ROUTE_KEY,
                "full",
            )
            .selectExpr("*", "priority IS DISTINCT FROM new_priority AS changed"),
            changes="count_if(changed)",
            later=f"count_if(valid_from > {date_sql})",
        )
        if not diff.metrics["changes"]:
            return
        if diff.metrics["later"] or any(
            int(partition) > closed_partition for partition in snapshot.folders
        ):
            raise ValueError(f"the history already has changes after {effective_date}")

        open_versions = diff.frame.where("new_priority IS NOT NULL").selectExpr(
            *ROUTE_KEY,
            "new_priority AS priority",
            f"IF(changed, {date_sql}, valid_from) AS valid_from",
        )
        closed_versions = diff.frame.where(
            f"changed AND valid_from < {date_sql}"
        ).selectExpr(*ROUTE_KEY, "priority", "valid_from", f"{date_sql} AS valid_to")
        versions = union_by_name(
            [
                self.table.read([closed_partition], snapshot),
                closed_versions,
                open_versions,
            ]
        )
        self.table.replace(versions, [_OPEN_PARTITION, closed_partition], snapshot)
