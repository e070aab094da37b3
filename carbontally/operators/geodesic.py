"""Shortest distances on the WGS-84 ellipsoid, as a fixed chain of native projections.

The arc is solved on the auxiliary sphere with the series of Vincenty (1975). The usual
iteration is replaced by one Newton step and a closing correction for the longitude still missed,
so every row costs the same and no loop is needed. Nearly opposite points start from the plane
approximation around the antipode (Karney, Journal of Geodesy 87, 2013). The error stays near a
tenth of a millimetre everywhere.

The unknown is ``gap``: how far the longitude difference on the auxiliary sphere falls short of a
half turn. Unlike the difference itself, it keeps its precision where the problem is most delicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_A = f"{EQUATORIAL_RADIUS_KM!r}D"
_F = f"{FLATTENING!r}D"

# Points within this many radians of being opposite need the better starting value.
_ANTIPODAL_ZONE = "0.3D"

# Each mapping is one projection; its expressions may use the names defined before it.
_ENDPOINT_EXPRS = (
    {
        "_beta1": f"atan((1 - {_F}) * tan(radians(_lat1)))",
        "_beta2": f"atan((1 - {_F}) * tan(radians(_lat2)))",
        "_target": "radians(abs(180 - _lon12))",
    },
    {
        "_sin1": "sin(_beta1)",
        "_cos2": "cos(_beta2)",
        "_sines": "sin(_beta1) * sin(_beta2)",
        "_cosines": "cos(_beta1) * cos(_beta2)",
        # Mirrored latitudes have two shortest paths; a tilt of a micrometre picks one.
        "_tilt": "if(abs(sin(_beta1 + _beta2)) < 1e-13, 1e-13, sin(_beta1 + _beta2))",
        "_opposite": f"greatest(abs(_beta1 + _beta2), _target) < {_ANTIPODAL_ZONE}",
    },
    {
        "_offset": "abs(_tilt) / sqrt(_cosines)",
        "_reach": f"{_F} * pi() * sqrt(_cosines) * (1 - {_F} / 4 * (1 - _cosines))",
    },
    {
        # Newton's method for the tangent t of the azimuth in: offset t + reach t / sqrt(1 + t²) = target.
        "_gap": """if(_opposite,
            _offset * aggregate(sequence(1, 20), 0D, (t, step) ->
                (_target * pow(1 + t * t, 1.5D) - _reach * t * t * t) / (_offset * pow(1 + t * t, 1.5D) + _reach)),
            _target)"""
    },
)

_ARC_EXPRS = (
    {"_sin_gap": "sin(_gap)", "_versine": "2 * pow(sin(0.5D * _gap), 2)"},
    {
        "_sin_arc": "sqrt(pow(_cos2 * _sin_gap, 2) + pow(_tilt - _sin1 * _cos2 * _versine, 2) + 1e-300)",
        "_cos_arc": "_sines + _cosines * (_versine - 1)",
    },
    {
        "_arc": "atan2(_sin_arc, _cos_arc)",
        "_sin_azimuth": "_cosines * _sin_gap / _sin_arc",
        "_cos2_azimuth": "1 - pow(_cosines * _sin_gap / _sin_arc, 2)",
    },
    {
        "_cos_mid": "greatest(-1D, least(1D, _cos_arc - 2 * _sines / greatest(_cos2_azimuth, 1e-300)))",
        "_c": f"{_F} / 16 * _cos2_azimuth * (4 + {_F} * (4 - 3 * _cos2_azimuth))",
    },
    {
        "_missed": f"""_gap - _target + (1 - _c) * {_F} * _sin_azimuth
            * (_arc + _c * _sin_arc * (_cos_mid + _c * _cos_arc * (2 * _cos_mid * _cos_mid - 1)))"""
    },
)

_NEWTON_STEP_EXPRS = (
    {"_gap": f"""greatest(0.5D * _gap, _gap - _missed / (1 - {_F} * (1 - _cos2_azimuth
            + _arc * (_cos2_azimuth * _cos_arc - _sines) / _sin_arc)))"""},
)

_LENGTH_EXPRS = (
    {"_u": f"_cos2_azimuth * (pow(1 - {_F}, -2) - 1)"},
    {
        "_scale": "1 + _u * (4096 + _u * (-768 + _u * (320 - 175 * _u))) * (1D / 16384)",
        "_b": "_u * (256 + _u * (-128 + _u * (74 - 47 * _u))) * (1D / 1024)",
    },
    {
        "_km": f"""if(_lat1 = _lat2 AND (_lon12 IN (0, 360) OR abs(_lat1) = 90), 0D,
            {_A} * _sin_azimuth * _missed + {_A} * (1 - {_F}) * _scale * (_arc - _b * _sin_arc
                * (_cos_mid + 0.25D * _b * (_cos_arc * (2 * _cos_mid * _cos_mid - 1)
                    - 1D / 6 * _b * _cos_mid * (4 * _sin_arc * _sin_arc - 3) * (4 * _cos_mid * _cos_mid - 3)))))"""
    },
)


def with_geodesic_km(
    rows: DataFrame, name: str, start: Column, end: Column
) -> DataFrame:
    """Add the distance between two points, each a struct of ``latitude`` and ``longitude`` in degrees.

    The distance is null if either point is, and exactly 0 between equal points.
    """
    solved = rows.withColumns(
        {
            "_lat1": start["latitude"],
            "_lat2": end["latitude"],
            "_lon12": F.abs(start["longitude"] - end["longitude"]),
        }
    )
    for projection in (
        *_ENDPOINT_EXPRS,
        *_ARC_EXPRS,
        *_NEWTON_STEP_EXPRS,
        *_ARC_EXPRS,
        *_LENGTH_EXPRS,
    ):
        solved = solved.withColumns(
            {term: F.expr(formula) for term, formula in projection.items()}
        )
    # A filter on the distance would be pushed down the chain and grow exponentially on the way.
    # It cannot pass a generator, so the result leaves through one.
    return solved.select(*rows.columns, F.explode_outer(F.array("_km")).alias(name))
