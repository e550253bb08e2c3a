import pytest
from pyspark.sql import functions as F

from riskweave.functions.parse import digits_int, lenient_int, space_trim, strip_ws

# (input, lenient INT, digits-only INT) as the cleaning and index parsers define them.
CASES = [
    ("7", 7, 7), (" 7 ", 7, 0), ("007", 7, 7), ("+5", 5, 0), ("-99", -99, 0),
    ("3.0", None, 0), ("1e2", None, 0), ("1,000", None, 0), ("abc", None, 0),
    ("", None, 0), (None, None, 0), ("2147483647", 2147483647, 2147483647),
    ("99999999999", None, 0), ("7\n", 7, 7), ("\t7\r\n", 7, 0), ("٣", None, 0),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in CASES], "s string")
    return df.select("s", lenient_int("s").alias("l"), digits_int("s").alias("d")).collect()


def test_lenient_int(parsed):
    assert [r["l"] for r in parsed] == [c[1] for c in CASES]


def test_digits_only(parsed):
    assert [r["d"] for r in parsed] == [c[2] for c in CASES]


def test_space_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  a  ",), ("\ta ",), (" a ",)], "s string")
    got = [r[0] for r in df.select(space_trim("s")).collect()]
    assert got == ["a", "\ta", " a "]


def test_strip_ws_removes_control_whitespace_only(spark):
    df = spark.createDataFrame([("\t a\r\n",), (" a",)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["a", " a"]


def test_parsers_stay_in_codegen(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("s"))
    plan = df.select(lenient_int("s"), digits_int("s"))._jdf.queryExecution().executedPlan().toString()
    assert "*(" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _lenient_rule(v):
    if v is None:
        return None
    s = v.strip("".join(chr(i) for i in range(33)))
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    n = int(s)
    return n if -2**31 <= n < 2**31 else None


def test_lenient_int_follows_sign_and_digits_rule(spark):
    from hypothesis import given, settings, strategies as st
    alphabet = st.sampled_from(list("0123456789+-. e,\t\n\r_x") + [" ", "٣", "７", "\x00"])
    samples = []

    @settings(max_examples=3000, database=None)
    @given(st.text(alphabet=alphabet, max_size=14))
    def collect(v):
        samples.append(v)

    collect()
    samples += ["2147483647", "2147483648", "-2147483648", "-2147483649", "00000000000000000007", "3.", ".5"]
    df = spark.createDataFrame([(v,) for v in samples], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [_lenient_rule(v) for v in samples]
