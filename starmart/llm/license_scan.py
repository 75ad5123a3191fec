"""Find license notices in texts by patience alignment with known notices.

Words that occur once in both a stretch of text and a notice are sure anchors.
The longest series of anchors in the same order on both sides is kept, and the
gaps between them are aligned in the same way, which bears with changed,
missing and added words. The share of the notice that is aligned is its
coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[a-z0-9][a-z0-9.+-]*")

# Usual notices, by SPDX license identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                   "implied."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
}


def words_of(text: str) -> list[str]:
    """Lower-case words without closing full stops and hyphens."""
    return [w.rstrip(".-") for w in WORD.findall(text.lower())]


def patience_align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words of ``a`` and ``b``, rising on both sides."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        ours, theirs = Counter(a[i:i_end]), Counter(b[j:j_end])
        at = {w: k for k, w in enumerate(b[j:j_end], j) if theirs[w] == 1}
        anchors = [(k, at[w]) for k, w in enumerate(a[i:i_end], i) if ours[w] == 1 and w in at]
        chain = rising(anchors)
        if chain:
            pairs += chain
            edges = [(i - 1, j - 1), *chain, (i_end, j_end)]
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:]) if p + 1 < q and r + 1 < s]
    return sorted(pairs)


def rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest series of anchors that rises on the second side as well."""
    tails: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(anchors):
        p = bisect_left(tails, j)
        back.append(ends[p - 1] if p else -1)
        tails[p:p + 1], ends[p:p + 1] = [j], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(anchors[k])
        k = back[k]
    return chain[::-1]


def find_notices(text: str | None, notices: dict[str, list[list[str]]], coverage: float) -> Iterator[tuple]:
    """Name, first and last word, and coverage of each notice in a text; of overlapping ones the best."""
    words = words_of(text or "")
    places = defaultdict(list)
    wanted = {w for forms in notices.values() for form in forms for w in form}
    for k, w in enumerate(words):
        if w in wanted:
            places[w].append(k)
    found = []
    for name, forms in notices.items():
        for form in forms:
            if sum(w in places for w in form) < coverage * len(form):
                continue
            # A notice with enough of its words keeps one of its rarest: enough of them to outnumber the losses.
            spare = int((1 - coverage) * len(form)) + 1
            lookout = sorted(range(len(form)), key=lambda k: len(places[form[k]]))[:spare]
            versions = {k for k, w in enumerate(form) if w[0].isdigit()}
            seen = -1
            for place in sorted({p - k for k in lookout for p in places[form[k]]}):
                low = max(0, place - spare)
                if place <= seen:
                    continue
                pairs = patience_align(words[low:place + len(form) + spare], form)
                if len(pairs) >= coverage * len(form) and versions <= {k for _, k in pairs}:
                    found.append((len(pairs), len(pairs) / len(form), name, low + pairs[0][0], low + pairs[-1][0]))
                    seen = low + pairs[-1][0]
    taken: list[tuple[int, int]] = []
    for _, share, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[3])):
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            yield name, first, last, share


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """One row per license notice in a document: ``doc_id``, ``license``, ``first_word``, ``last_word``, ``coverage``.

    At least ``coverage`` of a notice's words must align, its version among them. Positions count words
    from 0. Null and empty texts have no notices; repeated rows give repeated
    results.
    """
    known = {name: [words_of(t) for t in texts] for name, texts in (notices or NOTICES).items()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *hit) for i, text in zip(batch["doc_id"], batch["text"])
                    for hit in find_notices(text, known, coverage)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "first_word", "last_word", "coverage"])

    # As text, ids keep all their digits beside null ones.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        scan, "doc_id string, license string, first_word long, last_word long, coverage double"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
