"""Phrase counts and scores against plain Python."""

import random
import re
from collections import Counter

import pytest

from staywise.llm import collocations as co
from tests.llm.conftest import ODD


def expected(rows, least, longest=5, first=2000):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        seen = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            seen.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        wanted, n, found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}, totals[lang], []
        for p, a in wanted.items():
            if any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in wanted.items()):
                continue
            score, cut = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("slots, gathered", [(1 << 24, 3_000_000), (512, 40)])
def test_phrases_match_plain_counts(documents, monkeypatch, slots, gathered):
    """Texts made up for the test; with few slots, many phrases are counted needlessly."""
    monkeypatch.setattr(co, "SLOTS", slots)
    monkeypatch.setattr(co, "GATHERED", gathered)
    draw = random.Random(3)
    fixed = ["new york city", "as far as I can Tell", "go go go go go go", "état\x00 civil", "x.y z"]
    rows = []
    for i in range(240):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice("abcdefgh") for _ in range(25)]
        rows.append((i, draw.choice([" ", "  ", ", ", "\t"]).join(parts) + draw.choice(["", ".\n", "! "]), draw.choice(["en", "en", "fr", None]), "s", 0))
    rows += [(900 + i, "only in copies we meet. late phrase here now then", "de", "s", 0) for i in range(12)]
    found = co.collocations(documents(rows).repartition(5), least=12)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 12)


def test_first_rows_and_odd_texts(documents):
    rows = [(i, t, "en", "s", 0) for i, t in ODD] + [(50 + i, "a b c d. b a", "en", "s", 0) for i in range(5)]
    found = co.collocations(documents(rows), least=3, first=2)
    assert sorted(map(tuple, found.collect())) == expected(rows, 3, first=2)
    assert co.collocations(documents(ODD).where("false")).count() == 0
