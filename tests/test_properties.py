"""Property tests: Spark expressions against plain-Python versions of the same rules.

All generated cases are evaluated in one Spark job per property.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sentiflow.functions import text as T

# Letters that lower-case to ASCII (Kelvin sign, dotted capital I) are included on purpose.
TEXT_ALPHABET = list("aZb9_-- '.,!?#@\"\n\t") + ["é", "日", "K", "İ", "ß", "Σ"]
CSV_ALPHABET = list('ab ,,""x1') + ["é", "\t"]

TOKEN = re.compile(r"\w+(-\w+)?", re.ASCII)


def python_tokens(text):
    return [m.group(0) for m in TOKEN.finditer((text or "").lower())]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=40), min_size=200, max_size=200))
def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.toks for r in df.select("i", T.tokens("t").alias("toks")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_tokens(t), repr(t)
    counted = {r.i: set(r.w) for r in df.select("i", T.counted_words("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        want = {w for w in python_tokens(t) if len(w) >= 3 and w not in T.ENGLISH_STOP_WORDS}
        assert counted[i] == want, repr(t)
    grams = {r.i: r.g for r in df.select("i", T.bigrams(T.tokens("t")).alias("g")).collect()}
    for i, t in enumerate(texts):
        toks = python_tokens(t)
        assert grams[i] == [f"{a} {b}" for a, b in zip(toks, toks[1:])], repr(t)


NUMBER_ALPHABET = list("0123456789+-.eE x\t")
NUMBER_WORDS = ["NaN", "inf", "1e400", " 1", "0 ", "1.0", "-", "", "1d", "0x1p3"]
DECIMAL = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.text(alphabet=NUMBER_ALPHABET, max_size=8), st.sampled_from(NUMBER_WORDS)),
                min_size=300, max_size=300))
def test_decimal_parsing_matches_python(spark, values):
    from sentiflow.functions.parse import decimal_or_null, plain_int_or_null
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", decimal_or_null("v").alias("d"), plain_int_or_null("v").alias("n")).collect()
    for r in rows:
        v = values[r.i]
        m = DECIMAL.match(v)
        assert r.d == (float(m.group(1)) if m else None), repr(v)
        p = re.fullmatch(r" *([0-9]+) *", v)
        assert r.n == (int(p.group(1)) if p else None), repr(v)
