"""Property tests: the column expressions agree with plain-Python statements of the same rules."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pasarlytics.functions.ids import short_customer_id
from pasarlytics.functions.parsing import parse_money
from pasarlytics.operators.ranking import quintile_bucket


def money_rule(text):
    if text is None:
        return 0
    s = text.strip().replace("Rp", "").strip()
    s = re.sub(r"\.0$", "", s).replace(".", "").replace(",", "")
    # like Python's int() and pandas: surrounding white space is allowed
    return int(s) if re.fullmatch(r"\s*[+-]?\d{1,18}\s*", s) else 0


money_text = st.one_of(
    st.none(),
    st.builds(lambda pre, n, sep, tail: f"{pre}{n:,}".replace(",", sep) + tail,
              st.sampled_from(["", "Rp ", "Rp", " ", "-"]), st.integers(0, 10**9),
              st.sampled_from([".", ",", ""]), st.sampled_from(["", ".0", " ", "\t"])),
    st.text(alphabet="0123456789.,Rp -", max_size=12))


@settings(max_examples=60, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=30))
def test_parse_money_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_money(F.col("s"))).collect()]
    assert got == [money_rule(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=20))
def test_short_ids_match_md5_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "u string")
    got = [r[0] for r in df.select(short_customer_id(F.col("u"))).collect()]
    want = [f"Shope_{int(hashlib.md5((n if n is not None else 'UNKNOWN').encode()).hexdigest(), 16) % 99999 + 1:05d}"
            for n in names]
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 5000))
def test_quintile_bucket_formula(spark, n):
    ranks = sorted({1, n, max(1, n // 2), max(1, n // 5), max(1, (4 * n) // 5)})
    df = spark.createDataFrame([(r, n) for r in ranks], "rank long, n long")
    got = [r[0] for r in df.select(quintile_bucket(F.col("rank"), F.col("n"))).collect()]
    want = [1 if n == 1 else max(1, -(-5 * (r - 1) // (n - 1))) for r in ranks]
    assert got == want
