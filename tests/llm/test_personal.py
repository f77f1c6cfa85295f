"""Personal data against plain patterns, and in disguise.  All of it is made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillgate.llm import personal


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
}
PIECES = ["a", "b.c", "@", ".", "1", "25", "256", "0", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "+1 (555) 010-0199", "x@y.zz", "10.0.0.7", "é", "\n"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25))
def test_open_data_is_found_as_it_stands(parts):
    text = "".join(parts)
    for kind, (pattern, valid) in PLAIN.items():
        want = [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
        assert [(a, b) for k, a, b, disguised in personal.personal_spans(text) if k == kind and not disguised] == want


@pytest.mark.parametrize(
    "kind, hidden",
    [
        ("email", "john [at] example [dot] com"),
        ("email", "john(at)mail.example(dot)org"),
        ("email", "anna at example dot com"),
        ("email", "anna arroba correo punto es"),
        ("email", "jоhn@example.com"),  # With a Cyrillic letter.
        ("email", "jo​hn@exam­ple.com"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "+１ (555) 010-0199"),
        ("ip", "one nine two dot one six eight dot zero dot one"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111 1111 1111"),
    ],
)
def test_disguised_data_is_mapped_back_to_its_characters(kind, hidden):
    text = f"Ünter: {hidden}, ok"
    found = [(k, text[a:b]) for k, a, b, disguised in personal.personal_spans(text) if disguised]
    assert found == [(kind, hidden)]


@pytest.mark.parametrize("text", ["We met at example.com.", "one two three", "look at the dot com bubble", "at dot at dot", "naïve café", None, ""])
def test_ordinary_text_holds_nothing(text):
    assert personal.personal_spans(text) == []


@pytest.mark.parametrize("piece", ["a", "1", "1.", "@", " ", "+1(", "one ", "(at", "a@b", "é"])
def test_long_runs_take_time_in_proportion(piece):
    personal.personal_spans(piece * 200_000)


def test_every_row_has_a_result(spark):
    rows = [(1, "x@y.zz"), (1, "x@y.zz"), (None, None), (2, "")]
    got = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, len(r["spans"])) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 0)]
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
