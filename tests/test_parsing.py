"""Lenient parsing of landing text agrees with a plain reading of the same rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.functions import parsing as P

INT_TEXT = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$")

pieces = st.sampled_from(["", " ", "  ", "+", "-", ".", "0", "7", "45", "118", "2147483648", "e", "E2", "abc", "NaN", ",", "5.9"])
texts = st.lists(pieces, min_size=0, max_size=5).map("".join)


def expected_int(text):
    if text is None:
        return None
    m = INT_TEXT.match(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40))
def test_read_int_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(P.read_int("x")).collect()]
    assert got == [expected_int(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40))
def test_read_double_is_null_or_the_number(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(P.read_double("x")).collect()]
    for text, value in zip(values, got):
        if value is None:
            continue
        reference = float(text.strip())
        assert (math.isnan(value) and math.isnan(reference)) or value == reference


def test_text_after_an_object_or_a_list_makes_it_unreadable(spark):
    payloads = {
        "{'offer_id': 'a', 'amount': 2}": ("a", 2.0),
        " {'amount': 2} ": (None, 2.0),
        "{'amount': 2}] junk": None,
        "{'amount': 2} junk": None,
        "{'amount': 2}, {'amount': 3}": None,
        "{'amount': 2}, {'amount': 3}] junk": None,
        "{'amount': 2}]": None,
        "[{'amount': 2}]": None,
        "": None,
    }
    lists = {
        "['web', 'email']": ["web", "email"],
        '["web"] ': ["web"],
        "[]": [],
        "['web'] and more": None,
        "['web']] and more": None,
        "['web'], ['x']] and more": None,
        "['web'], ['email']": None,
        "web, email": None,
        "": None,
    }
    df = spark.createDataFrame([(x,) for x in payloads], "x string").select("x", P.parse_payload("x").alias("p"))
    got = {r["x"]: r["p"] and ((r["p"]["offer_id"], r["p"]["amount"]) if any(x is not None for x in r["p"]) else None) for r in df.collect()}
    assert got == payloads
    df = spark.createDataFrame([(x,) for x in lists], "x string").select("x", P.parse_channel_list("x").alias("p"))
    assert {r["x"]: r["p"] for r in df.collect()} == lists


def test_common_payloads_read_as_the_json_parser_reads_them(spark):
    ids = ["'offer id': 'ab12'", '"offer_id": "ab12"', "'offer_id': \"7\"", "'offer_id': 7", "'offer_id': ''", "'offer_id\": 'a'"]
    numbers = ["0", "5", "05", "5.0", "-5", "5.", ".5", "12.345678901234567", "999999999", "2147483648", "1e3", "'5'", "123456789012345678"]
    rewards = [f"'offer_id': 'a', {q}reward{q}: {n}" for n in numbers for q in "'\""]
    payloads = [*ids, *rewards, *[f"'amount': {n}" for n in numbers]]
    # White space before the closing brace changes nothing, but only the JSON parser reads it.
    df = spark.createDataFrame([("{" + p + end + "}" + after, p, end) for p in payloads for end in ("", " ") for after in ("", "\n", "\u2028")], "x string, p string, e string")
    rows = df.select("e", P.parse_payload("x").alias("read")).collect()
    assert [r["read"] for r in rows if r["e"] == ""] == [r["read"] for r in rows if r["e"] == " "]
    plain = {r["p"]: r["read"] for r in df.where("e = ''").select("p", P.parse_payload("x").alias("read"), "x").where("x like '%}'").collect()}
    assert tuple(plain["'offer id': 'ab12'"]) == ("ab12", None, None)
    assert tuple(plain["'offer_id': 'a', 'reward': 5"]) == ("a", None, 5)
    assert tuple(plain["'amount': 5.0"]) == (None, 5.0, None)
