-- Vincenty's inverse geodesic on WGS-84 in miles, and the detour limit for that distance.
-- Pairs without a distance have no row.
-- uses: measured_pairs, station_coordinates
WITH RECURSIVE reduced AS (
    SELECT p.origin, p.dest, 1 / 298.257223563::DOUBLE AS f,
           atan((1 - f) * tan(radians(a.lat))) AS u1,
           atan((1 - f) * tan(radians(b.lat))) AS u2,
           radians(b.lon - a.lon) AS gap
    FROM measured_pairs p
    JOIN station_coordinates a ON a.code = p.origin
    JOIN station_coordinates b ON b.code = p.dest
    WHERE (a.lat, a.lon) <> (b.lat, b.lon)
), iteration(origin, dest, f, u1, u2, gap, step, ss, cs, arc, sa, c2a, c2m, c, lam, moved) AS (
    SELECT *, 0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, gap, 1e0 FROM reduced
    UNION ALL
    SELECT origin, dest, f, u1, u2, gap, step + 1,
           sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS sin_arc,
           sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cos_arc,
           atan2(sin_arc, cos_arc) AS new_arc,
           cos(u1) * cos(u2) * sin(lam) / sin_arc AS sin_azimuth,
           1 - sin_azimuth * sin_azimuth AS cos2_azimuth,
           CASE WHEN cos2_azimuth = 0 THEN 0 ELSE cos_arc - 2 * sin(u1) * sin(u2) / cos2_azimuth END AS cos_mid,
           f / 16 * cos2_azimuth * (4 + f * (4 - 3 * cos2_azimuth)) AS k,
           gap + (1 - k) * f * sin_azimuth
               * (new_arc + k * sin_arc * (cos_mid + k * cos_arc * (2 * cos_mid * cos_mid - 1))) AS new_lam,
           abs(new_lam - lam)
    FROM iteration
    WHERE step < 200 AND moved >= 1e-12
), settled AS (
    SELECT origin, dest, 6378137 * (1 - f) AS polar,
           c2a * (pow(6378137, 2) - polar * polar) / (polar * polar) AS u,
           1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
           u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b,
           b * ss * (c2m + b / 4 * (cs * (2 * c2m * c2m - 1)
                                    - b / 6 * c2m * (4 * ss * ss - 3) * (4 * c2m * c2m - 3))) AS cut,
           round(polar * a * (arc - cut) / 1609.344::DOUBLE, 6) AS gcd
    FROM iteration
    WHERE moved < 1e-12
)
SELECT origin, dest, gcd, first(max_circuity ORDER BY line_no) AS max_circuity
FROM settled LEFT JOIN circuity_bands ON start_mile <= gcd AND gcd < end_mile
WHERE gcd > 0
GROUP BY origin, dest, gcd
