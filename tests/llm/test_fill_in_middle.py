"""Rearranged texts hold every character, and their pieces lead back to the original."""

import hashlib
import random
import re
from collections import Counter

from roadtally.llm import fill_in_middle as fim

RNG = random.Random(11)


def by_hand(key, text, seed=7, percent=100, spm_percent=50):
    """(n, form, output) of a text, put together as a whole."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PMS]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", text
    if h[3] % 100 < spm_percent:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    lines = ["", "a", "é\U0001f600", "word " * 9, "\r", "<P", "S>", "<"]
    texts = ["\n".join(RNG.choices(lines, k=RNG.randint(0, 12))) for _ in range(120)]
    return [*texts, "", None, "\n", "\n\n", "no line feed", "has <M> inside", "x" * 5000, "line\n" * 3000]


def test_output_and_restored_text(spark):
    rows = [(i, t, "own") for i, t in enumerate(odd_texts())]
    rows += [(None, "a\nb\nc", "own"), (None, "d\ne\n", "own"), (None, None, "own")]
    rows += [(5, "twice\nthe same\nrow\n", "own")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for chars in (fim.PIECE_CHARS, 7):
        pieces = fim.rearranged_pieces(docs, piece_chars=chars)
        texts = Counter(tuple(r) for r in fim.whole_texts(pieces).collect())
        assert texts == Counter((k, *by_hand(k, t or "")[1:]) for k, t, _ in rows)
        found = Counter((r["key"], r["n"], r["form"], r["output_sha256"], r["restored_sha256"])
                        for r in fim.restored_digests(pieces).collect())
        assert found == Counter(
            (k, n, form, hashlib.sha256(out.encode()).hexdigest(),
             hashlib.sha256((t or "").encode()).hexdigest())
            for k, t, _ in rows for n, form, out in [by_hand(k, t or "")])


def test_only_a_share_is_rearranged(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc\n") for i in range(600)], "doc_id long, text string")
    found = fim.whole_texts(fim.rearranged_pieces(docs, seed=3, percent=60, spm_percent=25)).collect()
    assert all((r["form"], r["text"]) == by_hand(r["key"], "a\nb\nc\n", 3, 60, 25)[1:] for r in found)
    forms = Counter(r["form"] for r in found)
    assert forms["psm"] > forms["plain"] > forms["spm"] > 0
    assert fim.restored_digests(fim.rearranged_pieces(docs.limit(0))).count() == 0
