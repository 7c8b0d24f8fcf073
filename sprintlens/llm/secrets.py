"""Finding secrets in text.

Three patterns find assigned credentials, cloud access ids and long hexadecimal
strings.  Beyond them, values that follow a credential's name are judged by how
many guesses an attacker would need: the cheapest way to cut the value into
dictionary words, dates, repeats, keyboard walks and characters tried one by one.
Values that cost more than a limit are reported as well, unless they are code,
placeholders, links or prose.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from math import log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
ASSIGNED_LENGTH, ACCESS_LENGTH = 6, 20
# Parts of the names that ASSIGNED looks for, to pass other texts by quickly.
NAMES = ("passw", "secret", "token", "apikey", "api_key")

# More names of credentials, also with an ending such as _key, and values with any
# characters.  Quoted ones reach to the closing quote on their line.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?"""
    r"""|(?:api|access|private|auth|encryption|signing|master|session|account|storage|shared)[_-]?key)"""
    r"""(?:[_-]?(?:access|key|base|value|string|hash|text|secret|token|\d{1,4})){0,3}["']?\x20*[:=]\x20*"""
    r"""(?:"([^"\r\n]{6,})"|'([^'\r\n]{6,})'|([^\s"']{6,}))|bearer\x20+([^\s"']{6,})""",
    re.ASCII | re.IGNORECASE,
)
CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "credential", "key", "bearer")
CLOSING = ".,;:)]}>"
# Log10 of the guesses from which a value counts as a secret.
HARD = 10.0

# Values that point to a secret or stand in for one.
INDIRECT = re.compile(
    r"""[A-Za-z_]\w*(?:(?:\.|->|::)\w+)*[(\[].*"""  # a call or a look-up in code
    r"""|[A-Za-z_]+(?:\.[A-Za-z_]+)+"""  # a dotted name
    r"""|\$?\{.*\}|<[^<>]*>|%\(\w+\)s|%\w+%|\$(?:[A-Z_][A-Z0-9_]*|[a-z_]+)"""  # a gap to fill in
    r"""|[a-z][a-z0-9+.-]*://[^@]*""",  # a link without a user's part
    re.ASCII | re.DOTALL,
)
PIECE = re.compile(r"[^\W_]+")
PLAIN_WORDS = re.compile(r"""[^\W\d_]+(?:[\s_.,;:!?'()-]+[^\W\d_]+)*[\s.,;:!?'()-]*""")
# Highest rank of a very common word.
COMMON = 300

WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("@4301!5$7", "aaeoiisst")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
LONGEST_WORD = 24


def ranked_words(path: str) -> dict[str, int]:
    """Whole words of a tokenizer's vocabulary with their rank, frequent first."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = (w.removesuffix("</w>") for w in sorted(vocabulary, key=vocabulary.get) if w.endswith("</w>"))
    return {w: n for n, w in enumerate((w for w in words if w.isalpha() and w.isascii() and len(w) > 2), 1)}


def _one_by_one(char: str) -> float:
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _walk_steps() -> frozenset[str]:
    return frozenset(row[i : i + 2][::way] for row in WALKS for i in range(len(row) - 1) for way in (1, -1))


STEPS = _walk_steps()


def guess_cost(value: str, words: Mapping[str, int]) -> float:
    """Log10 of the guesses that the cheapest segmentation of ``value`` needs."""
    lowered = value.lower()
    plain = lowered.translate(LOOKALIKES) if len(lowered) == len(value) else value
    spans: dict[int, list[tuple[int, float]]] = {}
    for pattern in (DATE, REPEAT):
        for m in pattern.finditer(lowered):
            if pattern is DATE:
                cost = log10(200 if len(m[0]) == 4 else 200 * 365)
            else:
                cost = min(sum(map(_one_by_one, m[1])), log10(words.get(m[1], 10**9))) + log10(len(m[0]) // len(m[1]))
            spans.setdefault(m.end(), []).append((m.start(), cost))
    best = [0.0]
    walk = 1
    for end in range(1, len(value) + 1):
        cost = best[-1] + _one_by_one(value[end - 1])
        for start, span in spans.get(end, ()):
            cost = min(cost, best[start] + span)
        walk = walk + 1 if lowered[end - 2 : end] in STEPS else 1
        # A walk may also start later, where a word ends inside it.
        for start in {end - walk, *range(max(end - walk, end - LONGEST_WORD), end - 2)} if walk > 2 else ():
            cost = min(cost, best[start] + log10(47 * 2 * (end - start)))
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if rank := words.get(plain[start:end]):
                changed = value[start:end] != plain[start:end]
                cost = min(cost, best[start] + log10(rank + 1) + changed * log10(4))
        best.append(cost)
    return best[-1]


def credential_cost(value: str, words: Mapping[str, int]) -> float:
    """Log10 of the guesses for a value given to a credential's name.

    Code, placeholders, links and prose tell where a secret is, or nothing, and are
    long enough to cost many guesses as a whole.  They are judged by their hardest
    piece of letters and digits, so a key inside a link still counts.
    """
    if INDIRECT.fullmatch(value.rstrip(".,;")) or is_prose(value, words):
        return max((guess_cost(piece, words) for piece in PIECE.findall(value)), default=0.0)
    return guess_cost(value, words)


def is_prose(value: str, words: Mapping[str, int]) -> bool:
    """Whether ``value`` is three or more plain words, a quarter of them very common
    ones, which words drawn at random for a passphrase hardly ever are."""
    if not PLAIN_WORDS.fullmatch(value):
        return False
    found = [len(w) < 3 or words.get(w.lower(), COMMON + 1) <= COMMON for w in PIECE.findall(value)]
    return len(found) > 2 and 4 * sum(found) >= len(found)


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that meet or overlap as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, last = merged.pop()
            end = max(end, last)
        merged.append((start, end))
    return merged


def find_spans(text: str, words: Mapping[str, int], hard: float = HARD) -> tuple[dict[str, list[tuple[int, int]]], float]:
    """Spans by kind, and the highest guess cost of a value after a name."""
    lowered = text.lower()
    found: dict[str, list[tuple[int, int]]] = {"assign": [], "access": [], "hex": [], "guess": []}
    if any(n in lowered for n in NAMES):
        found["assign"] = [m.span() for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    if "AKIA" in text:
        found["access"] = [m.span() for m in ACCESS_ID.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found["hex"] = [m.span() for m in HEX.finditer(text)]
    known = _merged(s for kind in found.values() for s in kind)
    highest = 0.0
    if any(n in lowered for n in CONTEXT_NAMES):
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            cost = credential_cost(m[m.lastindex], words)
            highest = max(highest, cost)
            if cost < hard:
                continue
            # What closes a sentence or a list after a bare value isn't part of it.
            needed = end if text[start - 1] in "\"'" else start + len(m[m.lastindex].rstrip(CLOSING))
            before = bisect_right(known, start, key=lambda s: s[0])
            if not before or known[before - 1][1] < needed:
                found["guess"].append((start, end))
    return found, highest


def _listed(found: Mapping[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    spans = sorted((a, n, b) for n, kind in enumerate(kinds) for a, b in found[kind])
    return ",".join(f"{kinds[n]}:{a}:{b}" for a, n, b in spans)


def find_secrets(documents: DataFrame, words: Mapping[str, int], hard: float = HARD) -> DataFrame:
    """One row per document: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``;
    ``base_sha256``, the digest of those spans; ``spans``, all spans as
    ``kind:start:end`` in code points; ``n_guess``, the values found by guess cost
    that the other spans don't cover; and ``hardest``, the highest log10 of guesses in the text.

    NULL counts as empty, which has no spans.  Whole texts are read; repeated rows
    and NULL ids are treated row by row.
    """
    words = dict(words)

    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, highest = find_spans(text or "", words, hard)
            base = _listed(found, ("assign", "access", "hex"))
            rows.append(
                (
                    len(found["assign"]),
                    len(found["access"]),
                    len(found["hex"]),
                    hashlib.sha256(base.encode()).hexdigest(),
                    _listed(found, ("assign", "access", "hex", "guess")),
                    len(found["guess"]),
                    highest,
                )
            )
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess", "hardest"])

    kind = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long, hardest double"
    return documents.select("doc_id", F.pandas_udf(search, kind)("text").alias("found")).select("doc_id", "found.*")


def secret_spans(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Secrets of all documents, with word ranks from a tokenizer's vocabulary."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return find_secrets(documents, ranked_words(path))
