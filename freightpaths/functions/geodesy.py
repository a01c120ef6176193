"""Geodesic distances on the WGS-84 ellipsoid.

Implements T. Vincenty, "Direct and Inverse Solutions of Geodesics on the Ellipsoid with
Application of Nested Equations" (1975). The method iterates to convergence, which Spark expressions
can only do without code generation and over ten times slower. It therefore runs as vectorized NumPy
on Arrow batches, once per distinct pair of positions in a batch.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS-84 ellipsoid parameters and the international mile.
EQUATORIAL_METRES = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_METRES = EQUATORIAL_METRES * (1 - FLATTENING)
METRES_PER_MILE = 1609.344

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 200

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def geodesic_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the geodesic distance in miles, rounded to six decimals, given names of columns in degrees.

    The result is null if a coordinate is null, the positions coincide, or they are so nearly
    antipodal that the iteration does not converge.
    """
    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on the result.
    return F.arrow_udf(_geodesic_miles_batch, DoubleType()).asNondeterministic()(
        lat1, lon1, lat2, lon2
    )


def _geodesic_miles_batch(
    lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
) -> pa.Array:
    coords = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in (lat1, lon1, lat2, lon2)]
    )
    pair_ids = np.zeros(len(lat1), np.int64)
    unique_keys = []
    for coord in coords:
        pair_ids, unique_keys = pd.factorize(
            pair_ids * len(pair_ids) + pd.factorize(coord, use_na_sentinel=False)[0]
        )
    unique_coords = np.empty((len(coords), len(unique_keys)))
    unique_coords[:, pair_ids] = coords
    miles = np.round(geodesic_metres(*unique_coords) / METRES_PER_MILE, 6)[pair_ids]
    return pa.array(miles, mask=~(miles > 0))


def geodesic_metres(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Return geodesic distances in metres, with NaN where no solution is found.

    Each pair stops iterating as soon as it converges, so its result is independent of the rest of the batch.
    """
    u1, u2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )
    lam = np.radians(lon2 - lon1)
    invariants = np.stack([np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2), lam])
    indices = np.arange(len(lam))
    metres = np.full(len(lam), np.nan)

    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(_MAX_ITERATIONS):
            next_lam, arcs = _compute_auxiliary_arcs(lam, *invariants)
            delta = np.abs(next_lam - lam)
            converged, active = delta < _TOLERANCE, delta >= _TOLERANCE
            metres[indices[converged]] = _arc_to_metres(*arcs[:, converged])
            if not active.any():
                break
            indices, lam, invariants = (
                indices[active],
                next_lam[active],
                invariants[:, active],
            )
    return metres


def _compute_auxiliary_arcs(lam, sin_u1, cos_u1, sin_u2, cos_u2, lon_diff):
    """Return the next estimate of the longitude difference ``lam`` on the auxiliary sphere, and the arc terms."""
    sin_lam, cos_lam = np.sin(lam), np.cos(lam)
    sin_sigma = np.sqrt(
        (cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2
    )
    cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
    sigma = np.arctan2(sin_sigma, cos_sigma)
    sin_alpha = cos_u1 * cos_u2 * sin_lam / sin_sigma
    cos_sq_alpha = 1 - sin_alpha**2
    cos_2sigma_m = np.where(
        cos_sq_alpha == 0, 0.0, cos_sigma - 2 * sin_u1 * sin_u2 / cos_sq_alpha
    )
    c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
    series = sigma + c * sin_sigma * (
        cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1)
    )
    next_lam = lon_diff + (1 - c) * FLATTENING * sin_alpha * series
    return next_lam, np.stack([sigma, sin_sigma, cos_sigma, cos_sq_alpha, cos_2sigma_m])


def _arc_to_metres(sigma, sin_sigma, cos_sigma, cos_sq_alpha, cos_2sigma_m):
    """Convert converged arcs on the auxiliary sphere to distances on the ellipsoid, in metres."""
    u_sq = cos_sq_alpha * (EQUATORIAL_METRES**2 - POLAR_METRES**2) / POLAR_METRES**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner = cos_sigma * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return POLAR_METRES * a * (sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * inner))


def cartesian_miles(lat: str, lon: str) -> tuple[str, str, str]:
    """Return expressions for a position's Earth-centred (ECEF) x, y and z coordinates, in miles.

    The Euclidean distance between two such points is a lower bound on their geodesic distance, so
    it can be used to prune pairs before running the solver.
    """
    squared_eccentricity = FLATTENING * (2 - FLATTENING)
    radius = f"{EQUATORIAL_METRES / METRES_PER_MILE}D / sqrt(1 - {squared_eccentricity}D * pow(sin(radians({lat})), 2))"
    return (
        f"{radius} * cos(radians({lat})) * cos(radians({lon}))",
        f"{radius} * cos(radians({lat})) * sin(radians({lon}))",
        f"{radius} * {1 - squared_eccentricity}D * sin(radians({lat}))",
    )


def upper_bound_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return an expression for an upper bound on the geodesic distance, at most about 1% above it.

    Uses the great-circle distance on a sphere with the ellipsoid's maximum radius of curvature,
    which is never shorter than the geodesic. One mile is added to cover rounding error.
    """
    radius = EQUATORIAL_METRES**2 / POLAR_METRES / METRES_PER_MILE
    lat1_rad = f"radians({lat1})"
    lat2_rad = f"radians({lat2})"
    lon_diff = f"radians({lon2} - {lon1})"
    cosine = f"sin({lat1_rad}) * sin({lat2_rad}) + cos({lat1_rad}) * cos({lat2_rad}) * cos({lon_diff})"
    return f"({radius}D * acos(greatest(least({cosine}, 1), -1)) + 1)"
