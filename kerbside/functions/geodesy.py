"""Geodesic distance on the WGS-84 ellipsoid, as a native Spark expression.

Consecutive bus positions are almost always close together, where Gauss's mid-latitude series is accurate to a
micrometre without iteration. Only long distances, usually caused by GPS outliers, need the more expensive search for
the initial azimuth (C. Karney, 2013), using the series of T. Vincenty (1975). Unlike Vincenty's own iteration, this
search also converges for antipodal points.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# WGS-84 ellipsoid parameters and the statute mile. Lengths are in metres.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
METRES_PER_MILE = 1609.344

POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
SHORT_DISTANCE_DEGREES = 0.05

# Length of one degree along the equator, for planar approximations over small areas.
METRES_PER_DEGREE = 111_320

_F = f"{FLATTENING}D"
_SECOND_ECCENTRICITY_SQ = f"{(EQUATORIAL_RADIUS / POLAR_RADIUS) ** 2 - 1}D"
_POLAR_CURVATURE_SQ = f"{EQUATORIAL_RADIUS**4 / POLAR_RADIUS**2}D"
# The relative distance error is roughly the square of the azimuth error (2e-7 after this many steps).
_BISECTION_STEPS = 24


def geodesic_metres(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the distance in metres between two points, given the names of their coordinate columns (in degrees).

    The result is exactly 0 for identical points and null if any coordinate is null.
    """
    delta_lat = f"({lat2} - {lat1})"
    delta_lon = f"({lon2} - {lon1})"
    is_long_distance = (
        f"(abs({delta_lat}) + abs({delta_lon}) > {SHORT_DISTANCE_DEGREES}D)"
    )
    # Keep the series outside the conditional so that Spark's subexpression elimination applies to it.
    distance_sq = _short_distance_squared_sql(
        f"({lat1} + {lat2}) / 2", delta_lat, delta_lon
    )
    return expr(
        f"sqrt(int(NOT {is_long_distance}) * {distance_sq}) + if({is_long_distance}, {_long_distance_sql(lat1, lat2, delta_lon)}, 0D)"
    )


def geodesic_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return ``geodesic_metres`` converted to statute miles."""
    return geodesic_metres(lat1, lon1, lat2, lon2) / METRES_PER_MILE


def _short_distance_squared_sql(mid_lat: str, delta_lat: str, delta_lon: str) -> str:
    ecc_sq = _SECOND_ECCENTRICITY_SQ
    cos_sq = f"pow(cos(radians({mid_lat})), 2D)"
    dlat_sq = f"pow(radians({delta_lat}), 2D)"
    dlon_sq = f"pow(radians({delta_lon}), 2D)"
    planar_term = (
        f"{cos_sq} * {dlon_sq} + {dlat_sq} / pow(1D + {ecc_sq} * {cos_sq}, 2D)"
    )
    curvature_term = f"""{dlat_sq} / 12D * ({dlon_sq} * ({cos_sq} * (2D - 3D * {ecc_sq} + 4D * {ecc_sq} * {cos_sq}) - 3D)
                                  + {dlat_sq} * {ecc_sq} * (6D * {cos_sq} - 3D)) - {cos_sq} * (1D - {cos_sq}) * pow({dlon_sq}, 2D) / 12D"""
    return f"{_POLAR_CURVATURE_SQ} * ({planar_term} + {curvature_term}) / (1D + {ecc_sq} * {cos_sq})"


def _let(name: str, body: str, **bindings: str) -> str:
    """Build SQL that evaluates each of ``bindings`` once and exposes it to ``body`` as ``name.<key>``."""
    fields = ", ".join(f"'{key}', {value}" for key, value in bindings.items())
    return f"transform(array(named_struct({fields})), {name} -> {body})[0]"


def _long_distance_sql(lat1: str, lat2: str, delta_lon: str) -> str:
    """Build SQL that computes the geodesic distance by bisection on the initial azimuth.

    The points are reflected so that the path starts in the southern hemisphere, at the endpoint further from the
    equator, and heads east. The longitude of its first northward crossing of the other latitude then increases
    monotonically with azimuth, so bisection always converges. The longitude residual is corrected along the parallel.
    """
    sin_sigma = "sin(_term.angle)"
    mid_term = "cos(_term.angle) * (2D * _term.mid * _term.mid - 1D)"
    spherical_delta_lon = " - ".join(
        f"atan2(_arc.east * sin(_arc.{endpoint}), cos(_arc.{endpoint}))"
        for endpoint in ("stop", "start")
    )
    lon_residual = f"""_ends.east - ({spherical_delta_lon}) + (1D - _term.c) * {_F} * _arc.east
        * (_term.angle + _term.c * {sin_sigma} * (_term.mid + _term.c * {mid_term}))"""
    coeff_a = "(1D + _term.u / 16384D * (4096D + _term.u * (-768D + _term.u * (320D - 175D * _term.u))))"
    coeff_b = "(_term.u / 1024D * (256D + _term.u * (-128D + _term.u * (74D - 47D * _term.u))))"
    metres = f"""{POLAR_RADIUS}D * {coeff_a} * (_term.angle - {coeff_b} * {sin_sigma} * (_term.mid + {coeff_b} / 4D * ({mid_term}
        - {coeff_b} / 6D * _term.mid * (4D * pow({sin_sigma}, 2D) - 3D) * (4D * _term.mid * _term.mid - 3D))))"""

    step_sql = f"""named_struct(
        'azimuth', _guess.azimuth + if(_miss.radians > 0, pi(), -pi()) / shiftleft(2L, _halving),
        'metres', if(_halving < {_BISECTION_STEPS}, 0D, {metres} + {EQUATORIAL_RADIUS}D * _arc.east * _miss.radians))"""
    cos_sq_alpha = "(1D - _arc.east * _arc.east)"
    step_sql = _let(
        "_term",
        _let("_miss", step_sql, radians=lon_residual),
        angle="_arc.stop - _arc.start",
        mid="cos(_arc.stop + _arc.start)",
        c=f"{_F} / 16D * {cos_sq_alpha} * (4D + {_F} * (4D - 3D * {cos_sq_alpha}))",
        u=f"{_SECOND_ECCENTRICITY_SQ} * {cos_sq_alpha}",
    )
    # On the auxiliary sphere: the sine of the equatorial azimuth, and the arcs from the equator to both endpoints.
    north_component = "cos(_guess.azimuth) * cos(_ends.south)"
    step_sql = _let(
        "_arc",
        step_sql,
        east="sin(_guess.azimuth) * cos(_ends.south)",
        start=f"-atan2(sin(_ends.south), {north_component})",
        stop=f"""atan2(sin(_ends.other),
                       sqrt(pow({north_component}, 2D) + sin(_ends.south - _ends.other) * sin(_ends.south + _ends.other)))""",
    )
    bisection_sql = f"""aggregate(sequence(1, {_BISECTION_STEPS}), named_struct('azimuth', pi() / 2, 'metres', 0D),
        (_guess, _halving) -> {step_sql}, _guess -> _guess.metres)"""
    max_reduced_lat, min_reduced_lat = (
        f"atan((1D - {_F}) * tan(radians({sql_func}(abs({lat1}), abs({lat2})))))"
        for sql_func in ("greatest", "least")
    )
    lon_separation = f"radians(abs(pmod({delta_lon} + 180D, 360D) - 180D))"
    return _let(
        "_ends",
        bisection_sql,
        south=max_reduced_lat,
        other=f"-sign({lat1} * {lat2}) * {min_reduced_lat}",
        east=lon_separation,
    )
