import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlab.functions.integers import parse_int

# Text inputs and the integer each must give (None: not an integer).
CASES = [
    ("NA", None), ("", None), (None, None), ("2147483648", None), ("-2147483649", None),
    ("   12", 12), ("12  ", 12), ("+5", 5), ("0730", 730), ("12.7", 12), ("-12.7", -12),
    ("12.", 12), (".5", 0), ("-.5", 0), (".", 0), ("12.0", 12), ("1e2", None), ("1_000", None),
    ("0x10", None), ("-", None), ("12.x", None), ("-2147483648", -2147483648),
    ("2147483647", 2147483647), ("00000000000000000042", 42), ("99999999999", None), ("+-1", None),
    ("1 2", None), ("abc", None), ("\t12", None), ("12\x7f", None), ("!", None), ("~1", None), ("12é", None),
]


def expected(text):
    """Plain-Python statement of the lenient integer rule."""
    if text is None:
        return None
    m = re.fullmatch(r" *([+-]?)([0-9]*)(\.[0-9]*)? *", text)
    if not m or (m.group(2) == "" and m.group(3) is None):
        return None
    value = int(m.group(2) or "0") * (-1 if m.group(1) == "-" else 1)
    return value if -(2**31) <= value < 2**31 else None


def test_contract_examples(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(parse_int("t")).collect()]
    assert got == [v for _, v in CASES]
    assert [expected(t) for t, _ in CASES] == [v for _, v in CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.from_regex(r"\A *[+-]?[0-9]{0,12}(\.[0-9]{0,3})? *\Z") | st.text(max_size=6), min_size=1, max_size=40))
def test_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int("t")).collect()]
    assert got == [expected(t) for t in texts]


def test_stays_in_codegen(spark):
    df = spark.createDataFrame([("12",)], "t string").select(parse_int(F.col("t")).alias("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
