"""Whitened embeddings, judged urls and shared beginnings, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction
from math import floor, inf, nan, sqrt

import numpy as np
import pytest

from quotelab.llm import conversation_trie, queries, url_reputation, whitening

# -- whitening ----------------------------------------------------------------


def made_up_vectors() -> list[tuple[int | None, list[float | None] | None, str]]:
    """Correlated vectors of four entries, and odd ones."""
    draw = np.random.default_rng(3)
    mixed = draw.normal(size=(90, 4)) @ draw.normal(size=(4, 4)) * 0.1 + 0.3
    rows = [[float(c) for c in v] for v in mixed]
    odd = [None, [], [0.1, None, 0.2, 0.3], [nan, 0.0, 0.0, 0.0], [0.0, inf, 0.0, 0.0], [1.0, 2.0], rows[0], rows[0]]
    return [(i if i != 5 else None, v, "extra") for i, v in enumerate([*rows, *odd])]


def vector_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation string").repartition(3)


def test_whitening_equals_exact_covariance(spark):
    rows = [(i, v) for i, v, _ in made_up_vectors() if v is not None and len(v) == 4]
    rows = [(i, v) for i, v in rows if all(c is not None and abs(c) < inf for c in v)]
    x = [[floor(1024 * c) + 100_000 for c in v] for _, v in rows]
    n = len(x)
    totals = [sum(column) for column in zip(*x)]
    centred = [[Fraction(n * c - s, n) for c, s in zip(v, totals)] for v in x]
    covariance = np.array([[float(sum(v[i] * v[j] for v in centred) / n) for j in range(4)] for i in range(4)])
    variances, axes = np.linalg.eigh(covariance)

    table = vector_table(spark, made_up_vectors())
    model = whitening.fit(table)
    assert model.n == n
    assert np.allclose(model.variances, variances[::-1], rtol=1e-12)
    assert np.allclose(model.explained, variances[::-1] / np.trace(covariance), rtol=1e-12)
    assert model.identity_error(table) < 1e-9
    found = table.where(model.fits("embedding")).select("vec_id", model.whiten("embedding").alias("f")).collect()
    expected = defaultdict(list)
    for (i, _), v, own in zip(rows, x, centred):
        values = np.array(own, float) @ axes[:, ::-1] / np.sqrt(variances[::-1])
        expected[i].append((sum((n * c - s) ** 2 for c, s in zip(v, totals)), abs(values)))
    assert len(found) == n
    for row in found:
        deviation, values = expected[row["vec_id"]][0]
        assert int(row["f"]["deviation"]) == deviation
        assert np.allclose(abs(np.array(row["f"]["whitened"])), values, rtol=1e-9, atol=1e-12)


def test_whitening_without_variance_or_rows(spark):
    empty = whitening.fit(vector_table(spark, []))
    assert empty.n == 0 and empty.explained == [] and empty.identity_error(vector_table(spark, [])) is None
    copies = vector_table(spark, [(i, [0.5, 0.25], "") for i in range(5)])
    model = whitening.fit(copies)
    assert model.n == 5 and not len(model.variances)
    found = copies.select(model.whiten("embedding").alias("f")).select("f.*").distinct().collect()
    assert [(int(d), w) for d, w in found] == [(0, [])]


def test_whitening_of_dependent_and_huge_entries(spark):
    rows = [(i, [float(i), 2.0 * i, 3.5e38 if i == 3 else 0.0], "") for i in range(9)]
    model = whitening.fit(vector_table(spark, rows))
    assert 1 <= len(model.variances) <= 3 and model.n == 9
    flat = whitening.fit(vector_table(spark, [(i, [i / 4, i / 2], "") for i in range(9)]))
    assert len(flat.variances) == 1 and flat.explained[0] == pytest.approx(1)


# -- urls ---------------------------------------------------------------------

URLS = [
    None, "", "no scheme", "http://", "http://a.net", "http://a.net/", "HTTP://A.Net/X?y#z", "http://x.example.net/en/1",
    "http://example.net/en", "https://www.example.com/de/7?u=http://b.org/fr/", "http://notexample.com/de/1",
    "http://é.org/fr/", "http://org/fr/x", "http://b.org/FR/", "http://b.org?q=/fr/", "http://u@h.net:80/p", "x://y://z/en/",
    "http://a.net/line\nbreak#x", "http://" + "a" * 50_000 + ".net/" + "b" * 50_000,
]
# The urls above are invented; the rules name reserved example domains.
RULES = queries.URL_RULES


def plain_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path


def plain_rule(host: str, path: str) -> tuple[str | None, str | None]:
    fits = []
    for verdict, rule in RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else (None, None)


def test_hosts_paths_and_rules(spark):
    rows = [(i, url, None, "h") for i, url in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean, host string")
    found = {r["page_id"]: r for r in url_reputation.judge(pages, RULES).collect()}
    assert len(found) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = plain_parts(url)
        rule, verdict = plain_rule(host, path)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == (verdict or "allow")  # nothing is labelled


def test_registered_domains(spark):
    hosts = {
        "www.a.example.com": ("example.com", "com"), "example.com": ("example.com", "com"), "com": ("com", "com"),
        "x.shop.co.uk": ("shop.co.uk", "co.uk"), "u@w.a.org:80": ("a.org", "org"), "10.0.0.1:8080": ("10.0.0.1",) * 2,
        "": ("", ""), "a.org.": ("a.org", "org"),
    }
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    domain = url_reputation.registered_domain("host")
    found = rows.select("host", domain, url_reputation.suffix_of(domain)).collect()
    assert {h: (d, s) for h, d, s in found} == hosts


def plain_bounds(pages: list[tuple[str, bool | None]]) -> dict[str, float]:
    """Bounds of the bad share of each host, level by level."""

    def level(groups, prior_of):
        chance = {g: n * prior_of(g) * (1 - prior_of(g)) for g, (n, _) in groups.items()}
        pairs = sum((groups[g][0] - 1) * chance[g] for g in groups)
        excess = sum((k - n * prior_of(g)) ** 2 - chance[g] for g, (n, k) in groups.items())
        weight = 1 / (min(max(excess / pairs, 0.001), 0.5) if pairs else 0.1) - 1
        return {g: ((k + weight * prior_of(g)) / (n + weight), n + weight) for g, (n, k) in groups.items()}

    def counted(name):
        groups = defaultdict(lambda: [0, 0])
        for host, bad in pages:
            groups[name(host)][0] += bad is not None
            groups[name(host)][1] += bool(bad)
        return groups

    domain, suffix = (lambda h: ".".join(h.split(".")[-2:])), (lambda h: h.split(".")[-1])
    n, k = counted(lambda h: "")[""]
    suffixes = level(counted(suffix), lambda g: (k + 0.5) / (n + 1))
    domains = level(counted(domain), lambda g: suffixes[suffix(g)][0])
    hosts = level(counted(lambda h: h), lambda g: domains[domain(g)][0])
    return {h: p - 2 * sqrt(p * (1 - p) / (w + 1)) for h, (p, w) in hosts.items()}


def test_reputation_is_drawn_from_host_to_suffix(spark):
    draw = random.Random(4)
    pages = []
    for host, rate, n in [
        ("a.bad.com", 0.97, 80), ("b.bad.com", 0.9, 30), ("new.bad.com", None, 3), ("one.bad.com", 1.0, 1),
        ("a.good.com", 0.05, 200), ("one.good.com", 1.0, 1), ("x.org", 0.3, 40), ("y.org", 0.2, 9),
    ]:
        pages += [(host, None if rate is None else draw.random() < rate) for _ in range(n)]
    rows = [(i, f"http://{host}/{i}", bad) for i, (host, bad) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, bad boolean").repartition(4)
    expected = plain_bounds(pages)
    found = url_reputation.judge(table).collect()
    assert len(found) == len(pages)
    for row in found:
        assert row["bound"] == pytest.approx(expected[row["host"]], rel=1e-9)
        assert row["verdict"] == ("block" if expected[row["host"]] > 0.5 else "allow")
    verdicts = {row["host"]: row["verdict"] for row in found}
    assert verdicts["a.bad.com"] == "block"
    assert verdicts["a.good.com"] == verdicts["one.good.com"] == verdicts["x.org"] == "allow"


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, bad boolean")
    assert url_reputation.judge(pages, RULES).count() == 0


# -- conversations ------------------------------------------------------------

TURNS = "conv_id long, turn long, role string, text string, depth int, high string"


def made_up_conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    """Invented chats that share beginnings of many lengths, copies and a very long one."""
    draw = random.Random(6)
    said = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["a b", "c", "", None, "d  e\tf"]))
    chats: dict[int, list] = {}
    for i in range(0, 400, 2):
        start = draw.choice(list(chats.values())) if chats and draw.random() < 0.8 else []
        chats[i - 40] = start[: draw.randint(0, 40)] + [said() for _ in range(draw.randint(0, 5))]
    chats[1001] = [("user", "again")] * 3000
    chats[1003] = [("user", "again")] * 2500 + [("user", "other")]
    return chats


def plain_tree(chats: dict[int, list[tuple[str | None, str | None]]]) -> dict[tuple[int, int], tuple]:
    """By listing every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in sorted(chats.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        ends[hash(path), len(path)].append(i)
        for depth in range(len(path) + 1):
            members[hash(path[:depth]), depth].append((i, path))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    nodes = {}
    has_child = set()
    for (_, depth), own in members.items():
        if depth:
            path = own[0][1]
            has_child.add((hash(path[: depth - 1]), depth - 1))
            children[hash(path[: depth - 1]), depth - 1] += 1
    for (key, depth), own in members.items():
        path = own[0][1]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[depth - 1][1])) if depth else 0
        for above in range(depth + 1):
            node = hash(path[:above]), above
            leaves[node] += (key, depth) not in has_child
            saved[node] += (len(own) - 1) * words
    for (key, depth), own in members.items():
        parent = members[hash(own[0][1][: depth - 1]), depth - 1][0][0] if depth else None
        text = ",".join(map(str, ends.get((key, depth), [])))
        node = key, depth
        nodes[own[0][0], depth] = (
            parent, len(own), children[node], leaves[node], saved[node], hashlib.sha256(text.encode()).hexdigest()
        )
    return nodes


def conversation_rows(chats):
    return [
        (i, None if at == 0 else at, role, text, 7, "extra")
        for i, turns in chats.items() for at, (role, text) in enumerate(turns)
    ]


def test_shared_beginnings_equal_a_list_of_all(spark):
    chats = {i: turns for i, turns in made_up_conversations().items() if i < 1000}
    rows = spark.createDataFrame([*conversation_rows(chats), (None, 1, "user", "lost", 0, "")], TURNS).repartition(5)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    found = queries.conversation_tree(rows, ids).collect()
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found}
    assert len(got) == len(found)
    assert got == plain_tree(chats)


def test_very_long_conversations(spark):
    chats = {i: turns for i, turns in made_up_conversations().items() if i > 1000}
    found = queries.conversation_tree(spark.createDataFrame(conversation_rows(chats), TURNS)).collect()
    got = {(r["conv_id"], r["depth"]): (r["n_convs"], r["n_children"], r["n_leaves"]) for r in found}
    assert len(got) == len(found) == 3002
    assert got[1001, 2500] == (2, 2, 2) and got[1001, 2501] == (1, 1, 1)
    assert got[1003, 2501] == (1, 0, 1) and got[1001, 3000] == (1, 0, 1)


def test_no_conversations(spark):
    assert queries.conversation_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_two_fattest_depths():
    for low in range(40):
        for high in range(low + 1, 41):
            fattest = max(range(low + 1, high + 1), key=lambda d: d & -d)
            assert conversation_trie.two_fattest(low, high) == fattest


def test_exit_edges_are_those_a_walk_finds():
    draw = random.Random(2)
    trie = conversation_trie.ZFastTrie()
    for i in range(600):
        turns = "".join(draw.choice("ab") for _ in range(draw.randint(0, 24)))
        path = [turns[:d].encode() for d in range(len(turns) + 1)]
        if trie.root:
            walked = trie.root
            while walked.bottom < len(path) - 1 and walked.path[walked.bottom] == path[walked.bottom]:
                below = trie.starts.get(path[walked.bottom + 1])
                if below is None:
                    break
                walked = below
            assert trie.exit_edge(path) is walked
        trie.insert(path, i)
