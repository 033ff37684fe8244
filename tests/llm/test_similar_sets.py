"""Groups of similar texts against all pairs, on small tables made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from drivewise.llm import near_duplicates, ngram_join, similar_sets

DOCS = "doc_id long, text string, component string, digest string, n int, bucket string"


def plain_groups(texts: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, tuple[int, int]]:
    """Size of the set and smallest linked id for each id, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    links, known = defaultdict(set), sorted(sets)
    for at, i in enumerate(known):
        for j in known[at + 1 :]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i].add(j)
                links[j].add(i)
    found = {}
    for i in known:
        if i not in found:
            found[i], stack = i, [i]
            while stack:
                for j in links[stack.pop()]:
                    if j not in found:
                        found[j] = i
                        stack.append(j)
    return {i: (len(sets[i]), found[i]) for i in known}


def invented(seed: int) -> list[tuple[int, str | None]]:
    """Texts with shared passages, chains of small edits and copies, some of them odd."""
    rng = random.Random(seed)
    words = [a + b for a in "bdfgk" for b in ("a", "e", "iß", "o", "u", "ai")]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "one two three four", "One two three\tfour"]
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(5, 120)) + (passage.split() if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(text).title() if rng.random() < 0.2 else " ".join(text))
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice([*words, f"new{rng.random()}"])
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize(("words", "percent"), [(4, 85), (2, 60)])
def test_joined_groups_equal_all_pairs(spark, seed, words, percent):
    rows = invented(seed)
    docs = spark.createDataFrame([(*x, "c", "d", 1, "b") for x in [*rows, rows[9], (None, "one two"), (None, None)]], DOCS)
    got = ngram_join.group(docs.repartition(4), words, percent).collect()
    assert len(got) == len(rows) + 3
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got if x.doc_id is not None} == plain_groups(rows, words, percent)
    assert sorted((x.n_shingles, x.component_id is None) for x in got if x.doc_id is None) == [(0, True), (1, False)]


def test_joined_groups_of_no_rows(spark):
    assert ngram_join.group(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("group", [near_duplicates.group, ngram_join.group])
def test_form_letters_are_told_apart(spark, group):
    """Letters that differ in the name alone: those of thirty words are near copies of nothing, those of ninety all of each other."""
    short = " ".join(f"word{i}" for i in range(12)), " ".join(f"word{i}" for i in range(12, 29))
    long = " ".join(f"term{i}" for i in range(50)), " ".join(f"term{i}" for i in range(50, 89))
    rows = [(i, f" name{i} ".join(long if i % 4 == 0 else short)) for i in range(20_000)]
    got = group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert all(x.component_id == (0 if x.doc_id % 4 == 0 else x.doc_id) for x in got)


def test_a_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    sets = spark.createDataFrame([(i, 41, [*range(40), 1000 + i]) for i in range(200)], "node long, n int, content array<long>")
    buckets = sets.selectExpr("explode(array(1, 2, 3)) as bucket", "node")
    tried, confirmed = [], similar_sets.confirmed

    def counted(pairs, *rest):
        tried.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(similar_sets, "confirmed", counted)
    assert similar_sets.link(buckets, sets, 75, centres=near_duplicates.CENTRES).select("component").distinct().count() == 1
    assert sum(tried) <= 2 * 200


def test_bits_drop_different_sets_and_no_similar_ones(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(62) for _ in range(700)]
    # Slices of one list: 700 members share 525 or more with each set that is similar enough.
    members = {0: base} | {k: base[: 10 * k] for k in range(1, 70)} | {k: [rng.getrandbits(62) for _ in range(300)] for k in range(70, 90)}
    rows = spark.createDataFrame([(k, len(x), x) for k, x in members.items()], "node long, n int, content array<long>")
    sets = rows.join(similar_sets.flipped(rows.select("node", F.explode("content").alias("shingle"))), "node")
    pairs = rows.select(F.col("node").alias("b")).where("b > 0").select(F.lit(0).cast("long").alias("a"), "b")
    left = {r.b for r in similar_sets.plausible(pairs, sets, 75).collect()}
    similar = {k for k in members if k and 100 * len({*base} & {*members[k]}) >= 75 * len({*base} | {*members[k]})}
    assert similar and similar <= left and not left & {*range(1, 40), *range(70, 90)}
    assert {r.b for r in similar_sets.confirmed(pairs, sets, 75).collect()} == similar
