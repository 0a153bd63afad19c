"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quotelab.llm.components import components
from quotelab.llm.jaccard_join import _first_meetings, _signed, near_duplicates


def shingles(text: str | None, size: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if 0 < len(words) < size:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def smallest_reachable(nodes, links) -> dict:
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def edited_texts() -> dict[int, str | None]:
    """Made-up texts and copies with more and more words changed."""
    draw = random.Random(11)
    word = lambda: "w" + str(draw.randint(0, 5000))
    texts: list[str | None] = [None, "", " \n", "a", "A", "a b", "a  B", "a b c", "é É"]
    for length in (6, 12, 25, 60, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(length)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    at = draw.randrange(len(copy))
                    copy[at : at + draw.randint(0, 1)] = [word()] * draw.randint(0, 2)
                texts.append(" ".join(copy))
    draw.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    texts = edited_texts()
    sets = {i: shingles(text, size) for i, text in texts.items()}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(texts, links)
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, key int")
    got = near_duplicates(rows.repartition(3), size, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == {
        i: (len(sets[i]), want[i]) for i in texts
    }
    assert len(got) == len(texts)


def test_very_short_texts_are_no_candidates(spark):
    texts = [(" ".join(f"w{i}" for i in range(n, n + n % 4 + 1)),) for n in range(400)]
    assert _signed(spark.createDataFrame(texts, "text string"), 3, 90).count() == 0


def test_sets_with_many_common_signatures_meet_few_times(spark):
    draw = random.Random(2)
    signatures = {key: {s for s in range(300) if draw.random() < 0.5} for key in range(12)} | {12: {300}, 13: {299, 300}}
    rows = [(s, key, key // 2) for key, own in signatures.items() for s in own]

    def members(placed, end):
        own = [F.col(c).alias(f"{c}_{end}") for c in ("group", "earlier")]
        return placed.select("signature", F.lit(0).alias("level"), F.col("key").alias(end), *own)

    met = [(r.a, r.b) for r in _first_meetings(spark.createDataFrame(rows, "signature long, key long, group long"), members).collect()]
    want = {(a, b) for a in signatures for b in signatures if a // 2 < b // 2 and signatures[a] & signatures[b]}
    assert set(met) == want
    assert len(met) < 5 * len(want), "they share about 75 signatures each"


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)]
    links += [(900 + i, 900 + (i + 1) % 7) for i in range(7)] + [(draw.randint(0, 90), draw.randint(0, 90)) for _ in range(60)]
    links = [(a, b) if draw.random() < 0.5 else (b, a) for a, b in links if a != b]
    want = smallest_reachable({x for link in links for x in link}, links)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and dict(got) == want
