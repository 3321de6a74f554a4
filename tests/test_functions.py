"""Column functions on small hand-made rows, including odd values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.functions import casts, geo, keys, text
from cardwatch.functions.calendar import minute_key, time_parts, weekday


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def test_int_cast_truncates_fraction_and_rejects_other_text(spark):
    df = one_column(spark, ["41.0", "41.9", "-3.7", "00501", "1e2", "3000000000", "", None, " 17 ", "N/A"])
    got = [r[0] for r in df.select(casts.to_int(F.col("x"))).collect()]
    assert got == [41, 41, -3, 501, None, None, None, None, 17, None]


def test_double_cast_keeps_nan_and_nulls_empty(spark):
    got = [r[0] for r in one_column(spark, ["", "nan", "2.5", "N/A"]).select(casts.to_double(F.col("x"))).collect()]
    assert got[0] is None and math.isnan(got[1]) and got[2] == 2.5 and got[3] is None


def test_boolean_cast(spark):
    got = [r[0] for r in one_column(spark, ["True", "1", "yes", "1.0", "FALSE", "", None]).select(casts.to_boolean(F.col("x"))).collect()]
    assert got == [True, True, True, None, False, None, None]


def test_date_cast(spark):
    got = [r[0] for r in one_column(spark, ["01/31/2024", "2024-02-30", "2024-02-29"]).select(casts.to_date(F.col("x"))).collect()]
    assert got[:2] == [None, None] and str(got[2]) == "2024-02-29"


DEVICE = "{'device_type': 'Mobile', 'os': 'Mozilla/5.0', 'browser': '(Windows'}"


@pytest.mark.parametrize("profile,expected", [
    ("staging", ("Mozilla", "Windows")),
    ("training", ("Windows", "Mozilla")),
    ("scoring", ("(Windows", "Mozilla")),
])
def test_device_profiles(spark, profile, expected):
    df = one_column(spark, [DEVICE])
    row = df.select(text.device_type(F.col("x")), text.device_field(F.col("x"), "os", profile),
                    text.device_field(F.col("x"), "browser", profile)).first()
    assert row[0] == "Mobile"
    assert (row[1], row[2]) == expected


def test_device_without_slash_runs_to_end_and_unmatched_values(spark):
    df = one_column(spark, ["{'os': 'Linux', 'browser': 'Edge'}", "{}", None, '{"os": "Linux/1"}'])
    rows = df.select(text.device_field(F.col("x"), "os", "staging"), text.device_field(F.col("x"), "os", "training"),
                     text.device_type(F.col("x"))).collect()
    assert rows[0][0] == "Linux', 'browser': 'Edge'}"
    assert (rows[1][0], rows[1][1], rows[1][2]) == ("", None, "")
    assert (rows[2][0], rows[2][1], rows[2][2]) == (None, None, None)
    # JSON-style text with double quotes never matches.
    assert rows[3][0] == ""


def test_first_quoted(spark):
    got = [r[0] for r in one_column(spark, ["['High']", "['A', 'B']", "High", "[]", "", None, "['Mixed Case ']"])
           .select(text.first_quoted(F.col("x"))).collect()]
    assert got == ["High", "A", None, None, None, None, "Mixed Case "]


def test_time_parts_weekday_and_minute_key(spark):
    df = one_column(spark, ["2024-01-07 09:05:00"]).select(casts.to_timestamp(F.col("x")).alias("ts"))
    parts = time_parts(F.col("ts"))
    row = df.select(*parts.values(), weekday(F.col("ts")), minute_key(F.col("ts"))).first()
    assert tuple(row) == (2024, 1, 7, 9, 5, 1, "202401070905")


def test_haversine_reference_points(spark):
    pts = [(0.0, 0.0), (0.0, 1.0), (90.0, 0.0), (0.0, 180.0), (None, 1.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(geo.haversine_km(F.col("lat"), F.col("lon"))).collect()]
    expected = [0.0, 111.195, 10007.543, 20015.087]
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, abs=1e-3)
    assert got[4] is None


def vincenty_to_origin(lat, lon):
    """Vincenty's inverse formula on WGS-84, as an independent check (not near antipodes)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    L = math.radians(-lon)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat))), 0.0
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sin_lam, cos_lam = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cosU2 * sin_lam, cosU1 * sinU2 - sinU1 * cosU2 * cos_lam)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cosU1 * cosU2 * sin_lam / sin_sigma
        cos2_alpha = 1 - sin_alpha ** 2
        cos2sm = cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha if cos2_alpha else 0.0
        C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        prev = lam
        lam = L + (1 - C) * f * sin_alpha * (sigma + C * sin_sigma * (cos2sm + C * cos_sigma * (-1 + 2 * cos2sm ** 2)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_sigma * (cos2sm + B / 4 * (cos_sigma * (-1 + 2 * cos2sm ** 2) - B / 6 * cos2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos2sm ** 2)))
    return b * A * (sigma - ds) / 1000.0


def test_geodesic_reference_points_and_gaps(spark):
    pts = [(0.0, 0.0), (0.0, 1.0), (90.0, 0.0), (0.0, 180.0), (None, 1.0), (float("nan"), 3.0), (91.0, 0.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(geo.geodesic_to_origin_km(F.col("lat"), F.col("lon"))).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.319, abs=0.01)
    assert got[2] == pytest.approx(10001.966, abs=0.01)
    assert got[3] == pytest.approx(20003.931, abs=0.01)
    assert got[4] == 0.0 and got[5] == 0.0 and got[6] is None


def test_geodesic_within_tolerance_of_vincenty(spark):
    rng = np.random.default_rng(7)
    lats = rng.uniform(-89, 89, 400)
    lons = rng.uniform(-170, 170, 400)
    pts = [(float(a), float(o)) for a, o in zip(lats, lons)] + [(0.001, 0.002), (-0.01, 0.0), (1.0, 1.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(geo.geodesic_to_origin_km(F.col("lat"), F.col("lon"))).collect()]
    for (lat, lon), g in zip(pts, got):
        exact = vincenty_to_origin(lat, lon)
        assert abs(g - exact) <= max(0.003 * exact, 0.01), (lat, lon, g, exact)


def test_location_key_is_stable_non_negative_and_never_null(spark):
    df = spark.createDataFrame([("C1", "1 Main St", "Town", "X"), ("C1", "1 Main St", "Town", "X"), (None, None, None, None)],
                               "a string, b string, c string, d string")
    got = [r[0] for r in df.select(keys.location_key(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == got[1] and all(k is not None and 0 <= k < 2 ** 31 for k in got)
