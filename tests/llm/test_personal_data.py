"""Personal data against the plain patterns, and disguised forms by their places. All data are made up."""

import hashlib
import random
import re

import pytest
from dealersync.llm import personal_data
from hypothesis import given, settings
from hypothesis import strategies as st

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text) if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


PARTS = ["a.b@", "@", "c-d.example", ".com", "x@y.z", "+1 (017) 555-7713", "+", "10.0.0.1", ".255", "256.", "00001",
         "4111 1111 1111 1111", "4111-1111", "79927398713", " ", "-", "é", "\n", "1", "0", "(", ")", "word", "²", "٣"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14))
def test_plain_spans_equal_the_patterns(parts):
    text = "".join(parts)
    assert [s[:3] for s in personal_data.find_spans(text) if not s[3]] == plain_spans(text)


@pytest.mark.parametrize(("kind", "disguised"), [
    ("email", "jo (at) mail [dot] example (dot) com"), ("email", "jo dot b at mail dot example dot com"),
    ("email", "jo @ example . com"), ("email", "jоhn@exаmple.com"), ("email", "jo\u200bhn@example.com"),
    ("phone", "plus four nine one seven one two three four five six seven"),
    ("phone", "＋４９ 171 2345678"), ("phone", "plus vier neun eins sieben eins zwei drei vier fünf sechs"),
    ("ip", "one nine two dot one six eight dot one dot five"),
    ("card", "four one one one, one one one one, one one one one, one one one one"),
])
def test_disguised_data_is_found_in_place(kind, disguised):
    for before, after in [("", ""), ("Écrivez \U0001f600 à ", ", merci"), ("a (dot) b\n", " \u200b.")]:
        text = before + disguised + after
        assert (kind, len(before), len(before) + len(disguised), True) in personal_data.find_spans(text)


@pytest.mark.parametrize("text", [
    "Meet me at example.com", "look at the dot", "one two three", "uno dos tres, un dos tres", "2 3 4 5 6 7 8 9 1 2 3",
    "он был at work dot", "5 at 7 dot 9", ""])
def test_clean_texts_hold_nothing(text):
    assert personal_data.find_spans(text) == []


def test_long_runs_take_linear_time():
    for unit in ("a", "1", " ", "1 ", "a dot ", "@a", "+1 ", "1.", "one ", "(", "a at b dot ", "\u200b", "a@b."):
        personal_data.find_spans(unit * (200_000 // len(unit)))


def test_all_documents_are_searched(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", "mail a@b.co and jo (at) b (dot) co", "x " * 150_000 + "+1 (017) 555-7713"] + [
        "".join(rng.choices(PARTS, k=12)) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(2, texts[2], "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for r in got:
        plain = plain_spans(texts[r.doc_id] or "")
        listed = [":".join(map(str, s)) for s in plain]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(",")) | {""}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in plain) for k in PATTERNS]
    assert {r.spans for r in got if r.doc_id == 2} == {"email:5:11,email:16:34"}
    empty = personal_data.personal_data(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
