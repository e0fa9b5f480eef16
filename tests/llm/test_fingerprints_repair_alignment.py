"""Fingerprints, conversation repair and token alignment against plain versions written out from their definitions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest

from paddock.llm import conversation_repair as repair
from paddock.llm import personal_data, token_alignment
from paddock.llm.token_alignment import Fragment


def _text(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("etaoinshrdlucmfwypvbgkjqxz", range(27, 1, -1), k=draw.randint(1, 9))) for _ in range(n))


# Fingerprints ------------------------------------------------------------------------------


# Conversations -----------------------------------------------------------------------------


def plain_repair(rows: list[int]) -> tuple[int, str]:
    """The best of all edits that cost no more than deleting everything."""
    found = []

    def go(i: int, cost: int, audit: str, roles: str) -> None:
        if cost > 2 * len(rows):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(i, cost + 5, audit + "I", roles + role)
        if i < len(rows):
            fault, role = divmod(rows[i], 4)
            go(i + 1, cost + 2, audit + "D", roles)
            if fault < 2:
                go(i + 1, cost + 5 * fault, audit + "K", roles + "suao"[role])
                for new in "ua":
                    go(i + 1, cost + 5 * fault + 1, audit + "R", roles + new)

    go(0, 0, "", "")
    return min(found)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(4)
    for _ in range(250):
        rows = [draw.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 14]) for _ in range(draw.randint(0, 6))]
        assert repair.cheapest_edits(rows) == plain_repair(rows), rows


def test_a_very_long_conversation_is_searched_once():
    rows = [1, 2, 2, 1, 9, 5] * 50_000
    cost, audit = repair.cheapest_edits(rows)
    assert len(audit) >= len(rows) and cost == sum({"K": 0, "D": 2, "R": 1, "I": 5}[e] for e in audit)


# Made up for the test: faults of each kind, nulls, an unknown role and an empty conversation.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."), (1, 5, "user", "And"),
    (2, None, None, None), (2, 3, "user", " \n"), (2, 4, "tool", "Done."), (3, 7, "assistant", "Hm!"), (None, 1, "user", "Who?"),
]


def test_conversations_are_judged_and_repaired(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(*t, i, "x") for i, t in enumerate(TURNS)], schema + ", line int, audit string").repartition(3)
    found = repair.find_repairs(rows, ["turn", "line"])
    by_id = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert by_id == {
        1: (2, 0, 1, 1, 1, 4, "KKKDD"), 2: (0, 2, 0, 0, 2, 6, "DDD"), 3: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = repair.apply_repairs(rows, found, ["turn", "line"])
    assert [tuple(r) for r in repaired.collect()] == [(1, i, *TURNS[i][2:]) for i in range(3)]
    text = "\n".join(f"{role}:{text}" for _, _, role, text in TURNS[:3])
    assert [tuple(r) for r in repair.digests(repaired).collect()] == [(1, hashlib.sha256(text.encode()).hexdigest())]
    none = spark.createDataFrame([], schema)
    assert repair.find_repairs(none).count() == repair.apply_repairs(none, repair.find_repairs(none)).count() == 0


def test_inserted_and_renamed_turns_are_written(spark):
    rows = spark.createDataFrame([(1, i, r, "T.") for i, r in enumerate(["user", "user", "assistant", "user"])], "conv_id long, turn long, role string, text string")
    edits = spark.createDataFrame([(1, "KIKKRI")], "conv_id long, audit string")
    assert [r.role + ":" + r.text for r in repair.apply_repairs(rows, edits).collect()] == [
        "user:T.", "assistant:", "user:T.", "assistant:T.", "user:T.", "assistant:",
    ]


# Tokens ------------------------------------------------------------------------------------

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(text: str) -> tuple[list, list] | None:
    """(id, first byte, end) of the tokens of both libraries; None if they don't give back the text."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    tokens = []
    coded = [(i, bytes(spelled[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    for side in (coded, pieces):
        if b"".join(raw for _, raw in side) != (" " + text).encode():
            return None
        ends, at = [], 0
        for i, raw in side:
            ends.append((i, at, at + len(raw)))
            at += len(raw)
        tokens.append(ends)
    return tokens[0], tokens[1]


@pytest.mark.parametrize("part", [1 << 16, 40])
def test_alignment_equals_a_plain_version(spark, monkeypatch, part):
    monkeypatch.setattr(token_alignment, "PART_CHARS", part)
    draw = random.Random(5)
    texts = [None, "", " ", "One", "has▁sign in it " * 9, "Don't  stop.\n\nNow, é́ñ　日本語 <|endoftext|> <s>\t x  ", "日本語の文章" * 20, "a" * 300]
    texts += [_text(draw, 60), _text(draw, 60), "so so so " * 30 + "\x00\r\n  end ", "so so so " * 30 + "\x00\r\n  end "]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, block int")
    links, expected = {}, {}
    for i, text, *_ in rows:
        both = plain_tokens(text) if text else None
        if not both:
            expected[i], links[i] = (0, 0, 0, 0), []
            expected[i] += ("",)
            continue
        a, b = both
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        groups, start = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(t[0]) for t in side if start <= t[1] and t[2] <= end) for side in (a, b)))
            start = end
        links[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        expected[i] = (len(a), len(b), len(cuts), len(links[i]), ";".join(groups))
    counts = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    found = token_alignment.align(docs, *PATHS, with_groups=True).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == expected[r.doc_id], r.doc_id
        own = links[r.doc_id]
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")
    assert token_alignment.align(docs.limit(0), *PATHS).count() == 0


def test_fragments_join_in_any_order():
    """Tokens of both kinds with random ends, cut at random places: every way of joining gives the same groups."""
    draw = random.Random(6)
    for _ in range(300):
        ends = [(end, side) for side in (0, 1) for end in sorted({*draw.sample(range(1, 20), draw.randint(0, 8)), 20})]
        both = {e for e, s in ends if s == 0} & {e for e, s in ends if s == 1}
        parts = []
        for end in range(1, 21):  # the finest cut: a fragment for each byte
            names = [",".join(str(end) for e, s in ends if e == end and s == side) for side in (0, 1)]
            parts.append(Fragment("|".join(names), cut=end in both))
        one_by_one = Fragment()
        for part in parts:
            one_by_one = one_by_one.join(part)
        while len(parts) > 1:
            at = draw.randrange(len(parts) - 1)
            parts[at : at + 2] = [parts[at].join(parts[at + 1])]
        assert parts[0] == one_by_one and one_by_one.closed().count(";") == len(both) - 1


# Personal data -----------------------------------------------------------------------------


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Sure spans by Python's own patterns: leftmost, without overlap, those that fail their check dropped."""
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            fits = (
                True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, 9 <= len(digits) <= 15,
            )[kind]
            if fits:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_sure_spans_of_long_random_texts_equal_plain_patterns(spark):
    draw = random.Random(9)
    # Made up for the test: signs that patterns are made of, and numbers that look real.
    signs = ["a", "b@c.de", "@", ".", "-", " ", " ", ",", "\n", "1", "22", "+1", "(", "é", "10.0.0.7", "4111 1111 1111 1111", "+44 20 7946 0958", " word "]
    texts = ["".join(draw.choices(signs, k=n)) for n in (5, 50, 500, 3000, 8000)] + ["12.5, " * 3000 + "a@b.cd"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        assert [tuple(s) for s in r.sure] == plain_spans(texts[r.doc_id])
        assert {tuple(s) for s in r.sure} <= {tuple(s) for s in r.spans}
    for r in personal_data.redact(docs).where("doc_id = 5").collect():
        assert r.text == "12.5, " * 3000 + "[email]"


def test_a_text_of_many_numbers_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "17.25, 3 of 12\n" * 130_000 + "a@b.cd")], "doc_id long, text string")
    start = time.monotonic()
    assert personal_data.redact(docs).first().text.endswith("12\n[email]")
    assert time.monotonic() - start < 90
