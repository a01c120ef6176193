"""Enrich DataFrames that contain station codes with station attributes, distances and circuity limits."""

from __future__ import annotations

from math import isnan

from pyspark.sql import Column, DataFrame

from freightpaths.config import RoutingConfig
from freightpaths.functions.expressions import exprs, literal
from freightpaths.functions.geodesy import geodesic_miles, upper_bound_miles
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.functions.rules import is_connection_allowed
from freightpaths.runtime.joins import fan_out_join
from freightpaths.runtime.stage import materialize

#: Maximum number of valid circuity bands to inline in the query plan. Larger band tables are joined instead.
MAX_INLINED_BANDS = 256

_BUCKET_MILES = 50
_MAX_GEODESIC_MILES = 12_500

# Default attribute values for codes that are missing from the station dimension.
_UNKNOWN_STATION_DEFAULTS = {
    "lat": "NULL",
    "lon": "NULL",
    "country": "''",
    "inbound": "false",
    "outbound": "false",
    "customs": "false",
    "gateway": "false",
    "open": "true",
}


def miles_between(start: str, end: str) -> Column:
    """Return the miles between two stations, using the ``lat`` and ``lon`` added by :meth:`Geography.locate`."""
    return geodesic_miles(f"{start}_lat", f"{start}_lon", f"{end}_lat", f"{end}_lon")


class Geography:
    """The station dimension, materialized once for all downstream lookups.

    Adds an ``open`` column to the dimension, which indicates whether the gateway rule allows
    freight to connect at the station.
    """

    def __init__(self, station_dimension: DataFrame, config: RoutingConfig) -> None:
        self.stations = materialize(
            station_dimension.selectExpr(
                "*", f"{is_connection_allowed('country', 'gateway', config)} AS open"
            )
        )

    def locate(
        self, rows: DataFrame, station_cols: list[str], attributes: list[str]
    ) -> DataFrame:
        """Add a ``<station_col>_<attribute>`` column for each combination of ``station_cols`` and ``attributes``."""
        for key in station_cols:
            lookup = self.stations.lookup(
                f"code AS {key}",
                *(f"{attr} AS found_{key}_{attr}" for attr in attributes),
            )
            rows = rows.join(lookup, key, "left")
        defaults = {
            f"{key}_{attr}": _UNKNOWN_STATION_DEFAULTS[attr]
            for key in station_cols
            for attr in attributes
        }
        return rows.selectExpr(
            f"* EXCEPT ({', '.join(f'found_{name}' for name in defaults)})",
            *(
                f"coalesce(found_{name}, {default}) AS {name}"
                for name, default in defaults.items()
            ),
        )

    def with_distance(
        self, rows: DataFrame, name: str = "gcd", at_least: str | None = None
    ) -> DataFrame:
        """Add the direct distance in miles from ``origin`` to ``dest``, or null if it is undefined.

        Rows whose distance upper bound is below the SQL expression ``at_least`` are filtered out before the
        geodesic is computed. If :meth:`locate` has already added coordinates for both endpoints, they are
        reused. The coordinate columns are dropped from the result.
        """
        has_coords = {"origin_lat", "origin_lon", "dest_lat", "dest_lon"} <= set(
            rows.columns
        )
        df = rows if has_coords else self.locate(rows, MARKET_KEY, ["lat", "lon"])
        if at_least:
            df = df.where(
                f"{upper_bound_miles('origin_lat', 'origin_lon', 'dest_lat', 'dest_lon')} >= {at_least}"
            )
        df = df.withColumn(name, miles_between(*MARKET_KEY))
        return df.selectExpr("* EXCEPT (origin_lat, origin_lon, dest_lat, dest_lon)")


class DetourLimits:
    """Circuity limits: the maximum ratio of path distance to direct distance for each market.

    The limit is the ``max_circuity`` of the first band in the file with ``start_mile <= distance <
    end_mile``. If that value is null, or no band matches, the limit is null and the market has no regular path.
    """

    def __init__(self, circuity_bands: DataFrame, geography: Geography) -> None:
        self.geography = geography
        self._bands = circuity_bands.where("start_mile < end_mile")
        self._first_bands = (
            self._bands.orderBy("line_no").limit(MAX_INLINED_BANDS + 1).collect()
        )

    def measure(self, rows: DataFrame) -> DataFrame:
        """Add the direct distance (``gcd``), ``band`` and ``max_circuity`` of each row's market."""
        return self.with_limit(self.geography.with_distance(rows))

    def with_limit(self, df: DataFrame) -> DataFrame:
        """Add the ``band`` and ``max_circuity`` for each row's ``gcd``."""
        if len(self._first_bands) > MAX_INLINED_BANDS:
            return self._join_bands(materialize(df).frame)
        return df.selectExpr(
            "*",
            f"CAST({self._of_first_match('line_no')} AS bigint) AS band",
            f"CAST({self._of_first_match('max_circuity')} AS double) AS max_circuity",
        )

    def with_circuity(self, paths: DataFrame) -> DataFrame:
        """Add ``gcd``, ``max_circuity`` and ``circuity`` to paths that have a ``distance``.

        Circuity is computed in the task that builds the paths, so those over the limit can be filtered
        out before any shuffle. A lookup table of market distances would avoid recomputing geodesics, but
        building it takes a second pass over the paths, and joining it would shuffle every rejected path.
        """
        return self.measure(paths).selectExpr(
            "* EXCEPT (band)", "distance / gcd AS circuity"
        )

    def keep_within_limit(self, paths: DataFrame) -> DataFrame:
        """Return the paths within their circuity limit, with the columns added by :meth:`with_circuity`.

        Most other paths are pruned before any geodesic is computed, because their endpoints are closer
        together than any band allows for a path of that length.
        """
        candidates = self.geography.with_distance(
            paths, at_least=self._least_gcd("distance")
        )
        enriched = self.with_limit(candidates).selectExpr(
            "* EXCEPT (band)", "distance / gcd AS circuity"
        )
        return enriched.where("circuity <= max_circuity")

    def _least_gcd(self, length: str) -> str | None:
        """Return SQL for the minimum direct distance any band allows for ``length``, or None if it can't be derived."""
        bands = [band for band in self._first_bands if band.max_circuity]
        if (
            not bands
            or len(self._first_bands) > MAX_INLINED_BANDS
            or any(isnan(band.max_circuity) for band in bands)
        ):
            return None
        lower_bounds = (
            f"IF({length} <= {literal(band.end_mile * band.max_circuity + 1)},"
            f" greatest({literal(band.start_mile)}, {length} / {literal(band.max_circuity)}), NULL)"
            for band in bands
        )
        return f"least({', '.join(lower_bounds)}, NULL)"

    def _of_first_match(self, field: str) -> str:
        cases = " ".join(
            f"WHEN gcd >= {literal(band.start_mile)} AND gcd < {literal(band.end_mile)} THEN {literal(band[field])}"
            for band in self._first_bands
        )
        return f"CASE {cases} END" if cases else "NULL"

    def _join_bands(self, df: DataFrame) -> DataFrame:
        """Join each row to its first matching band, rewriting the range join as an equi-join on mileage buckets."""

        def to_bucket(miles: str) -> str:
            return f"floor(least(greatest({miles}, 0), {_MAX_GEODESIC_MILES}) / {_BUCKET_MILES})"

        distances = (
            df.where("gcd IS NOT NULL")
            .selectExpr("gcd", f"{to_bucket('gcd')} AS bucket")
            .distinct()
        )
        bands = self._bands.selectExpr(
            "*",
            f"explode(sequence({to_bucket('start_mile')}, {to_bucket('end_mile')})) AS bucket",
        )
        matches = (
            fan_out_join(materialize(distances), materialize(bands), ["bucket"])
            .where("gcd >= start_mile AND gcd < end_mile")
            .groupBy("gcd")
            .agg(
                *exprs(
                    "min(line_no) AS band",
                    "min_by(max_circuity, line_no) AS max_circuity",
                )
            )
        )
        return df.join(matches, "gcd", "left")
