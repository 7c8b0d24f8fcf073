"""Divergence of sources against a plain loop over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sprintlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def _documents():
    rng = random.Random(4)
    words = [a + b for a in "abcdé" for b in ("", "x", "Y", "ß", "日")]
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "en", "en", "de", None])
        source = f"s{rng.randrange(9)}" if rng.random() < 0.6 else "hot"
        text = rng.choice([" ", ", ", "\n", "1"]).join(rng.choices(words, k=rng.randrange(12)))
        rows.append((i, text, lang, source, "clash", "clash"))
    rows += [rows[0], rows[0], (1, None, "en", None, None, None), (2, "12 34", "en", "no words", None, None)]
    rows += [(3, "rare", "fr", "a", None, None), (4, "", "fr", "b", None, None), (5, "Zebra " * 3000, "de", "long", None, None)]
    return rows


def _expected(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        whole = shares(sum(own.values(), Counter()))
        by_source = {s: shares(c) for s, c in own.items()}
        for source, p in by_source.items():
            parts = {
                "pair": [(s, sum(abs(p[t] - q[t]) for t in kept)) for s, q in by_source.items() if s != source],
                "term": [(t, p[t] - whole[t]) for t in kept if own[source][t] and p[t] > whole[t]],
            }
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                for rank, (item, value) in enumerate(items[: top if part == "term" else None], 1):
                    found.add((lang, source, part, item, value, rank))
    return found


# Blocks of a few sources and terms make many cells.
@pytest.mark.parametrize("sources, terms, held", [(64, 16384, 300_000), (3, 4, 5)])
def test_divergence_matches_a_plain_loop(spark, monkeypatch, sources, terms, held):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rows = _documents()
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), 30, 5).collect()
    want = _expected(rows, 30, 5)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_split_in_slices_between_words(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BYTES", 4)
    assert [w for part in divergence._words(b"one Three5five,  nine ") for w in part] == [b"one", b"three", b"five", b"nine"]
