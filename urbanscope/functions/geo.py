"""WGS-84 geodesic distance as a Spark column expression.

Up to 1,000 km the distance is the straight chord between the two points on the
WGS-84 ellipsoid, bent into an arc whose radius is the ellipsoid's radius of
curvature at the midpoint in the direction of the line (Euler's formula).
Its relative error stays below 1e-7 there. Longer lines are solved by Vincenty's
inverse iteration, which holds 1e-9 up to 19,000 km; it does not settle for
points on nearly opposite sides of the globe, whose distance may be off by
some kilometres. The expression is built-in
arithmetic, so it runs in filters and join conditions without Python, and it
gives exactly 0 for equal points. Every radius test in the library is strict
(``d < r``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in km, flattening and squared eccentricity.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# Mean radius of curvature.
EARTH_KM = 6367.5
# Kilometres per degree of latitude, a lower bound over the ellipsoid, and per
# degree of longitude at the equator; used to size boxes and join cells.
KM_PER_DEG_LAT_MIN = 110.574
KM_PER_DEG_LNG_EQUATOR = 111.320

# Lines with a longer chord are solved by iteration; each step gains two to three digits.
FAR_KM = 1000.0
FAR_STEPS = 12


def _as_col(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def _let(value: Column, body) -> Column:
    """Bind ``value`` to a lambda variable and evaluate ``body`` on it.

    Each intermediate quantity of the formula is used several times; binding
    it once keeps the expression linear in size instead of copying whole
    subtrees, which matters when the optimizer moves the distance into filter
    and join conditions.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _ecef(phi: Column, lam: Column):
    sin_phi = F.sin(phi)
    n = WGS84_A_KM / F.sqrt(1 - WGS84_E2 * sin_phi * sin_phi)
    return (n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam),
            n * (1 - WGS84_E2) * sin_phi)


def earth_xyz(lat: str, lng: str) -> tuple[Column, Column, Column]:
    """The point in km from the middle of the earth, along three right-angled axes."""
    return _ecef(F.radians(lat), F.radians(lng))


def chord_km(distance_km: float) -> float:
    """The straight line between two points so far apart.

    It depends on place and direction by less than a tenth of a millimetre up to 10 km.
    """
    return 2 * EARTH_KM * math.sin(distance_km / (2 * EARTH_KM))


def _chord_and_frame(p: Column) -> Column:
    x1, y1, z1 = _ecef(p["phi1"], p["lam1"])
    x2, y2, z2 = _ecef(p["phi2"], p["lam2"])
    return F.struct(
        (x2 - x1).alias("dx"), (y2 - y1).alias("dy"), (z2 - z1).alias("dz"),
        ((p["phi1"] + p["phi2"]) / 2).alias("phi_m"),
        ((p["lam1"] + p["lam2"]) / 2).alias("lam_m"),
    )


def _arc(v: Column) -> Column:
    dx, dy, dz = v["dx"], v["dy"], v["dz"]
    phi_m, lam_m = v["phi_m"], v["lam_m"]
    # Components of the chord along local east and north at the midpoint give
    # the line's azimuth.
    east = -F.sin(lam_m) * dx + F.cos(lam_m) * dy
    north = (-F.sin(phi_m) * F.cos(lam_m) * dx - F.sin(phi_m) * F.sin(lam_m) * dy
             + F.cos(phi_m) * dz)
    sin_pm = F.sin(phi_m)
    return F.struct(
        F.sqrt(dx * dx + dy * dy + dz * dz).alias("chord"),
        (east * east).alias("e2"), (north * north).alias("n2"),
        (1 - WGS84_E2 * sin_pm * sin_pm).alias("w"),
    )


def _radius(a: Column) -> Column:
    horiz = a["e2"] + a["n2"]
    cos2_az = F.when(horiz == 0, F.lit(1.0)).otherwise(a["n2"] / horiz)
    w = a["w"]
    meridian = WGS84_A_KM * (1 - WGS84_E2) / (w * F.sqrt(w))
    normal = WGS84_A_KM / F.sqrt(w)
    return F.struct(
        a["chord"].alias("chord"),
        (1 / (cos2_az / meridian + (1 - cos2_az) / normal)).alias("radius"),
    )


def _distance(r: Column) -> Column:
    ratio = r["chord"] / (2 * r["radius"])
    return 2 * r["radius"] * F.asin(F.when(ratio > 1, F.lit(1.0)).otherwise(ratio))


def _great_ellipse(a: Column, b: Column, lam: Column) -> Column:
    """The line between two points on the auxiliary sphere, ``lam`` apart in longitude there."""
    def angles(v: Column) -> Column:
        sin_sigma = F.sqrt(v["x"] * v["x"] + v["y"] * v["y"])
        sin_alpha = F.when(sin_sigma == 0, F.lit(0.0)).otherwise(v["x"] * F.cos(a["u"]) / sin_sigma)
        return F.struct(
            F.atan2(sin_sigma, v["z"]).alias("sigma"), sin_sigma.alias("sin_sigma"), v["z"].alias("cos_sigma"),
            sin_alpha.alias("sin_alpha"), (1 - sin_alpha * sin_alpha).alias("cos2_alpha"),
        )

    def with_middle(v: Column) -> Column:
        # The equator has no point nearest to a pole; any value serves there.
        middle = v["cos_sigma"] - 2 * F.sin(a["u"]) * F.sin(b["u"]) / v["cos2_alpha"]
        return v.withField("cos_2m", F.when(v["cos2_alpha"] < 1e-15, F.lit(0.0)).otherwise(middle))

    parts = F.struct(
        (F.cos(b["u"]) * F.sin(lam)).alias("x"),
        (F.cos(a["u"]) * F.sin(b["u"]) - F.sin(a["u"]) * F.cos(b["u"]) * F.cos(lam)).alias("y"),
        (F.sin(a["u"]) * F.sin(b["u"]) + F.cos(a["u"]) * F.cos(b["u"]) * F.cos(lam)).alias("z"),
    )
    return _let(_let(parts, angles), with_middle)


def _far_km(p: Column) -> Column:
    """Vincenty's inverse solution, from the lower point to the higher so that both ways agree."""
    def point(phi: str, lam: str) -> Column:
        return F.struct(F.atan((1 - WGS84_F) * F.tan(p[phi])).alias("u"), p[lam].alias("lam"))

    def next_lam(a: Column, b: Column, v: Column) -> Column:
        c = WGS84_F / 16 * v["cos2_alpha"] * (4 + WGS84_F * (4 - 3 * v["cos2_alpha"]))
        bend = v["cos_2m"] + c * v["cos_sigma"] * (2 * v["cos_2m"] * v["cos_2m"] - 1)
        return b["lam"] - a["lam"] + (1 - c) * WGS84_F * v["sin_alpha"] * (v["sigma"] + c * v["sin_sigma"] * bend)

    def length(v: Column) -> Column:
        polar2 = (1 - WGS84_F) ** 2
        u2 = v["cos2_alpha"] * (1 - polar2) / polar2
        scale = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
        b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        m2 = v["cos_2m"] * v["cos_2m"]
        bend = v["cos_2m"] + b / 4 * (
            v["cos_sigma"] * (2 * m2 - 1)
            - b / 6 * v["cos_2m"] * (4 * v["sin_sigma"] * v["sin_sigma"] - 3) * (4 * m2 - 3)
        )
        return WGS84_A_KM * (1 - WGS84_F) * scale * (v["sigma"] - b * v["sin_sigma"] * bend)

    def solve(ends: Column) -> Column:
        a, b = ends["a"], ends["b"]
        lam = F.aggregate(
            F.sequence(F.lit(1), F.lit(FAR_STEPS)), b["lam"] - a["lam"],
            lambda lam, _: _let(_great_ellipse(a, b, lam), lambda v: next_lam(a, b, v)),
        )
        return _let(_great_ellipse(a, b, lam), length)

    one, other = point("phi1", "lam1"), point("phi2", "lam2")
    return _let(F.struct(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")), solve)


def geodesic_km(lat1, lng1, lat2, lng2, within: float | None = None) -> Column:
    """The geodesic distance in km between two points, as one column.

    Points are given as column names, columns or numbers (degrees). A null
    coordinate gives a null distance; equal points give exactly 0, and
    swapping the points gives the same value. Where only distances below
    ``within`` km matter, naming it saves the planner the formula for long lines.
    """
    near = within is not None and within <= FAR_KM
    p1, l1, p2, l2 = (_as_col(v) for v in (lat1, lng1, lat2, lng2))
    points = F.struct(
        F.radians(p1).alias("phi1"), F.radians(l1).alias("lam1"),
        F.radians(p2).alias("phi2"), F.radians(l2).alias("lam2"),
    )

    def length(p: Column, a: Column) -> Column:
        short = _let(_radius(a), _distance)
        return short if near else F.when(a["chord"] > FAR_KM, _far_km(p)).otherwise(short)

    d = _let(points, lambda p: _let(
        _chord_and_frame(p), lambda v: _let(_arc(v), lambda a: length(p, a))
    ))
    return d.cast("double")


def with_geodesic_km(df: DataFrame, out: str, lat1, lng1, lat2, lng2,
                     within: float | None = None) -> DataFrame:
    """Add column ``out`` = :func:`geodesic_km` of the two points."""
    return df.withColumn(out, geodesic_km(lat1, lng1, lat2, lng2, within))


def lat_margin_deg(radius_km: float) -> float:
    """Degrees of latitude that surely cover ``radius_km``."""
    return radius_km / KM_PER_DEG_LAT_MIN * 1.001 + 1e-9


def lng_margin_deg(radius_km: float, max_abs_lat: float) -> float:
    """Degrees of longitude that surely cover ``radius_km`` up to ``max_abs_lat``.

    Returns ``None`` when the circle may reach a pole, where no longitude
    bound holds.
    """
    top = max_abs_lat + lat_margin_deg(radius_km)
    if top >= 89.0:
        return None
    # The parallel's radius on the ellipsoid is at least the sphere's at the
    # geocentric latitude; 0.995 absorbs the difference with room to spare.
    per_deg = KM_PER_DEG_LNG_EQUATOR * math.cos(math.radians(top)) * 0.995
    return radius_km / per_deg * 1.001 + 1e-9


def box_filter(lat: Column, lng: Column, centre_lat: float, centre_lng: float,
               radius_km: float) -> Column:
    """A cheap bounding box that contains every point closer than ``radius_km``.

    It is a plain range test, so it reaches the Parquet scan as pushed filters
    and prunes row groups before any trigonometry runs.
    """
    dlat = lat_margin_deg(radius_km)
    cond = lat.between(centre_lat - dlat, centre_lat + dlat)
    dlng = lng_margin_deg(radius_km, abs(centre_lat))
    if dlng is not None and dlng < 180:
        lo, hi = centre_lng - dlng, centre_lng + dlng
        if lo >= -180 and hi <= 180:
            cond = cond & lng.between(lo, hi)
        else:
            cond = cond & lng.isNotNull()
    else:
        cond = cond & lng.isNotNull()
    return cond


def geodesic_sql(lat1: str, lng1: str, lat2: str, lng2: str, out: str, prefix: str = "_g") -> str:
    """The same distance as :func:`geodesic_km` up to 1,000 km, as a DuckDB select-list fragment.

    Each step is a named select item that later items reference (DuckDB
    resolves aliases defined earlier in the same select list), so reference
    queries can state a distance in plain SQL. Helper items start with
    ``prefix``; the distance is named ``out``.
    """
    p, a, e2 = prefix, repr(WGS84_A_KM), repr(WGS84_E2)
    return f"""
    radians({lat1}) AS {p}_f1, radians({lng1}) AS {p}_l1,
    radians({lat2}) AS {p}_f2, radians({lng2}) AS {p}_l2,
    {a} / sqrt(1 - {e2} * sin({p}_f1) * sin({p}_f1)) AS {p}_n1,
    {a} / sqrt(1 - {e2} * sin({p}_f2) * sin({p}_f2)) AS {p}_n2,
    {p}_n2 * cos({p}_f2) * cos({p}_l2) - {p}_n1 * cos({p}_f1) * cos({p}_l1) AS {p}_dx,
    {p}_n2 * cos({p}_f2) * sin({p}_l2) - {p}_n1 * cos({p}_f1) * sin({p}_l1) AS {p}_dy,
    {p}_n2 * (1 - {e2}) * sin({p}_f2) - {p}_n1 * (1 - {e2}) * sin({p}_f1) AS {p}_dz,
    ({p}_f1 + {p}_f2) / 2 AS {p}_fm, ({p}_l1 + {p}_l2) / 2 AS {p}_lm,
    -sin({p}_lm) * {p}_dx + cos({p}_lm) * {p}_dy AS {p}_east,
    -sin({p}_fm) * cos({p}_lm) * {p}_dx - sin({p}_fm) * sin({p}_lm) * {p}_dy
        + cos({p}_fm) * {p}_dz AS {p}_north,
    CASE WHEN {p}_east * {p}_east + {p}_north * {p}_north = 0 THEN 1.0
         ELSE {p}_north * {p}_north / ({p}_east * {p}_east + {p}_north * {p}_north)
    END AS {p}_cos2az,
    1 - {e2} * sin({p}_fm) * sin({p}_fm) AS {p}_w,
    1 / ({p}_cos2az / ({a} * (1 - {e2}) / ({p}_w * sqrt({p}_w)))
         + (1 - {p}_cos2az) / ({a} / sqrt({p}_w))) AS {p}_radius,
    sqrt({p}_dx * {p}_dx + {p}_dy * {p}_dy + {p}_dz * {p}_dz) AS {p}_chord,
    2 * {p}_radius * asin(CASE WHEN {p}_chord / (2 * {p}_radius) > 1 THEN 1.0
                              ELSE {p}_chord / (2 * {p}_radius) END) AS {out}"""
