"""Property tests: the column rules against plain Python statements of them."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.functions import casts, text

INT_TEXT = st.text(alphabet="0123456789.-+e ", max_size=14)
LIST_TEXT = st.text(alphabet="[]'ab ,", max_size=12)


def python_int(s):
    m = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]*)? *", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def python_first_quoted(s):
    parts = s.split("'")
    return parts[1] if len(parts) > 1 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(INT_TEXT, min_size=1, max_size=60))
def test_int_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(casts.to_int(F.col("x"))).collect()]
    assert got == [python_int(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(LIST_TEXT, min_size=1, max_size=60))
def test_first_quoted_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(text.first_quoted(F.col("x"))).collect()]
    assert got == [python_first_quoted(v) for v in values]
