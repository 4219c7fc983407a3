"""Tests for secret detection. All credentials, names and addresses here are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import documents, make_edge_case_rows
from voltrail.llm.credentials import find_secrets

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
KEY = "madeUp/" + "Zz9+" * 8 + "q"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

LINKED_SECRET_CASES = {
    f"{ACCESS_KEY_ID}\n{KEY}": [("key", KEY)],
    f"{KEY} stands alone": [],
    f"{ACCESS_KEY_ID}\n \n{KEY}": [],
    f"{ACCESS_KEY_ID}{'.' * 200}{KEY}": [("key", KEY)],
    f"{ACCESS_KEY_ID}{'.' * 201}{KEY}": [],
    "user=ann password=abc": [("user", "user=ann"), ("assign", "password=abc")],
    "password=abc pwd=def": [],
    "user=ann host=db.example see https://db.example/": [],
    "😀 pwd: 'x1' at https://db.example/a.": [
        ("pass", "pwd: 'x1"),
        ("url", "https://db.example/a"),
    ],
    "token=abcdefgh\nhost = db.example\n\nuser=bob": [("host", "host = db.example")],
    "https://db.example/?token=abc": [],
    f"login: ann {'0' * 900} server=db": [
        ("user", "login: ann"),
        ("host", "server=db"),
    ],
}


def find_standalone_spans(text: str) -> list[tuple]:
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_standalone_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "\n\n",
        "😀",
        "é",
        "abcd",
    ]
    fragments += ["AKIA", "0123456789AB", "0123456789abcdef", "token=", 'secret = "']
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[5],
        (5, ACCESS_KEY_ID),
        (None, ACCESS_KEY_ID),
        (400, f"token={'a' * 32} " * 5_000),
    ]

    docs = documents(spark, rows)
    scanned_df = find_secrets(docs)
    actual = Counter(
        (row.doc_id, *(span[:3] for span in row.secrets if not span.linked))
        for row in scanned_df.collect()
    )
    assert scanned_df.columns == docs.columns
    assert actual == Counter(
        (row[0], *find_standalone_spans(row[1] or "")) for row in rows
    )


def test_weak_matches_require_nearby_complementary_match(spark):
    scanned_rows = find_secrets(
        documents(spark, enumerate(LINKED_SECRET_CASES))
    ).collect()
    actual = {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets if s.linked]
        for row in scanned_rows
    }
    assert actual == LINKED_SECRET_CASES
