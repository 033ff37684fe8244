"""The text operators against brute-force versions on small tables made up here."""

from __future__ import annotations

import inspect
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drivewise.llm import contamination, host_rules, licenses, lines, mixing, near_duplicates, packing, queries, token_files, toxicity, url_filters
from drivewise.llm.tokens import id_bytes

DOCS = "doc_id long, text string, source string, score string"
WORDS = [f"{a}{b}{c}" for a in "bdkm" for b in "aeiou" for c in ("r", "ns", "lt", "ß")]


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, nulls, an empty and a very long text, a repeated row."""
    rng = random.Random(5)
    found = [text(rng, rng.randint(20, 200)) for _ in range(60)]
    for k in range(40):
        words = found[k % 4].split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        found.append(" ".join(words))
    found += [None, "", " \n ", "one two", "One two", text(rng, 30_000), "a\nb\n" * 40]
    table = [(i, x, f"host{i % 5}" if i % 7 else None, "clash") for i, x in enumerate(found)]
    return [*table, table[3], (None, "no id here", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(value: str | None) -> set:
    words = (value or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = [(i, shingle_set(x)) for i, x, *_ in rows if i is not None]
    least = {i: i for i, _ in sets}
    for _ in range(len(sets)):
        before = dict(least)
        for i, a in sets:
            for j, b in sets:
                if a and b and 4 * len(a & b) >= 3 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if before == least:
            break
    got = near_duplicates.group(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == least
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.group(empty).count() == 0


def test_packing_loses_nothing_and_is_tight(docs, rows, empty):
    got = packing.pack(docs, queries.word_vocabulary(), 256).collect()
    tokenizer = Tokenizer.from_file(queries.word_vocabulary())
    ids = {i: [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0] for i, x, *_ in rows}
    places = defaultdict(list)
    for r in got:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == 256 * r.piece and len(part) == r.length <= 256
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(len(ids[i]) for i, *_ in rows)
    assert sum(r.length for r in got) == total
    assert len(places) <= 1.05 * total / 256 + 1
    assert packing.pack(empty, queries.word_vocabulary()).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_needs_at_most_one_more_than_the_fewest(seed):
    rng = random.Random(seed)
    lengths, capacity = [rng.randint(1, 10) for _ in range(8)], 10
    counts = {x: lengths.count(x) for x in lengths}

    def fewest(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        options = [fewest(left[1:], (*rooms, capacity - left[0]))] if len(rooms) < 8 else []
        for k in {r: i for i, r in enumerate(rooms) if r >= left[0]}.values():
            options.append(fewest(left[1:], tuple(r - left[0] * (i == k) for i, r in enumerate(rooms))))
        return min(options)

    plan = packing.plan(counts, capacity)
    assert plan[:, 3].max() + 1 <= fewest(tuple(sorted(lengths, reverse=True)), ()) + 1


def test_token_files_count_every_document(docs, rows, empty):
    tokenizer = Tokenizer.from_file(queries.word_vocabulary())
    tokenizer.encode_special_tokens = True
    want = sorted((-1 if i is None else i, len(tokenizer.encode(x or "", add_special_tokens=False).ids)) for i, x, *_ in rows)
    got = token_files.document_tokens(docs, queries.word_vocabulary(), queries.END_OF_TEXT, block_tokens=100).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens) for r in got) == want
    assert token_files.document_tokens(empty, queries.word_vocabulary(), queries.END_OF_TEXT).count() == 0


def test_measures_of_texts():
    assert host_rules.measure_text("a b\xa0# c\n\na b\xa0# c\n \nx".encode()) == (7, 11, 2, 1, 6)
    assert host_rules.measure_text(b"") == (0, 0, 0, 0, 0)


def test_hosts_with_many_failures_lose_all_documents(spark):
    good, bad = " ".join(map(str, range(60))), "short"
    table = [(i, bad if i % 10 else good, "bad.example") for i in range(60)] + [(100 + i, good, f"h{i % 4}") for i in range(80)] + [(200, good, None)]
    kept = {r.doc_id: r.kept for r in host_rules.judge(spark.createDataFrame(table, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(60)) and all(kept[i] for i in kept if i >= 100)


def test_leaked_items_are_found_whole_or_edited(spark, docs, empty):
    rng = random.Random(8)
    items = [(i, text(rng, rng.randint(12, 40)) + ". " + text(rng, 4) + ".") for i in range(50)] + [(50, None), (51, "")]
    table = [(i, text(rng, rng.randint(0, 300)) + " " + items[i][1] + " " + text(rng, rng.randint(0, 300))) for i in range(50)] + [(99, text(rng, 500))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find(spark.createDataFrame(table, "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i) for i in range(50)}
    assert contamination.find(docs, bench).count() == 0 and contamination.find(docs, bench.limit(0)).count() == 0
    assert contamination.find(empty, bench).count() == 0


def test_repeated_lines_stay_once(spark, docs, rows, empty):
    rng = random.Random(3)
    line = text(rng, 40)
    near = line.replace(line.split()[20], "changed", 1)
    table = [(1, f"{text(rng, 9)}\n{line}\n\nend one"), (2, f"{line}\nown {text(rng, 9)}"), (3, near), (4, None)]
    got = {r.doc_id: r for r in lines.deduplicate(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert got[1].text == table[0][1] and got[2].text == table[1][1].split("\n")[1] and got[3].text == "" and got[4].text is None
    whole = lines.deduplicate(docs)
    assert whole.count() == len(rows) and whole.columns[:4] == docs.columns
    assert lines.deduplicate(empty).count() == 0


def test_bands_miss_fewer_than_one_in_a_thousand_lines_at_the_threshold():
    least = inspect.signature(lines.deduplicate).parameters["percent"].default / 100
    assert (1 - least**lines.ROWS) ** lines.BANDS < 0.001


def test_lines_of_one_word_differ_after_their_first_characters(spark):
    table = ["https://a.org/1", "https://b.org/2", "1234567890123", "1234567899999", "internationally known", "internationalism knowledge", "𝒳𝒴𝒵abcde1", "𝒳𝒴𝒵abcde234567"]
    got = lines.deduplicate(spark.createDataFrame(list(enumerate(table)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(table))


def test_lines_without_a_like_are_not_written(spark, monkeypatch):
    rows, written, stored = [(i, random.Random(i).randbytes(60).hex()) for i in range(200)], [], lines.stored

    def counted(df, name):
        found = stored(df, name)
        written.append(found.count())
        return found

    monkeypatch.setattr(lines, "stored", counted)
    assert lines.groups(spark.createDataFrame(rows, "doc_id long, text string")).where("node != component").count() == 0
    assert written and sum(written) == 0


def test_lines_are_picked_by_a_bitmap_of_ids(spark):
    every = spark.range(20_000).select(F.shiftrightunsigned(F.xxhash64("id"), 24).alias("line_id"), "id")
    edges = spark.createDataFrame([(0, -1), (2**40 - 1, -2), (2**29 - 1, -3), (2**29, -4)], every.schema)
    ids = every.where("id < 3000").union(edges).select("line_id")
    found = {r.id for r in lines.probable(every.union(edges), ids).collect()}
    assert found >= {*range(-4, 0), *range(3000)} and len(found) < 3050
    assert lines.probable(every, ids.where("false")).count() == 0


def test_groups_of_lines_equal_all_pairs(spark):
    rng = random.Random(12)
    table = [text(rng, rng.randint(1, 30)) for _ in range(60)] + ["short", "x", "short"]
    for k in range(120):
        # Up to 40 variants of one line, so that some buckets are large.
        words = table[k % 3 if k < 80 else k % 60].split()
        words[rng.randrange(len(words))] = "".join(rng.choices("xyz", k=4))
        table.append(" ".join(words))
    sets = {x: {x[i : i + 8] for i in range(max(1, len(x) - 7))} for x in table}
    name = {x: x for x in sets}
    for x, a in sets.items():
        for y, b in sets.items():
            # At this similarity, the bands miss one pair in a million.
            if x < y and 100 * len(a & b) >= 85 * len(a | b) and name[x] != name[y]:
                old, new = name[y], name[x]
                name = {z: new if c == old else c for z, c in name.items()}
    docs = spark.createDataFrame(list(enumerate(table)), "doc_id long, text string")
    digests = {bytes(r.digest): r.line for r in lines.occurrences(docs).collect()}
    got = {digests[bytes(r.node)]: digests[bytes(r.component)] for r in lines.groups(docs, 85).collect()}
    assert {frozenset(y for y in sets if name[y] == name[x]) for x in sets} == {frozenset(y for y in sets if got.get(y, y) == got.get(x, x)) for x in sets}


def plain_licences(text: str, known: list[tuple[str, str]]) -> dict[str, float]:
    """How much of each licence's best wording stands anywhere in a text, with all runs that name its version."""

    def runs(x: str) -> set:
        words = re.findall(r"[^\x00-/:-@\[-`{-~]+", x.lower())
        return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}

    found, own = {}, runs(text)
    for name, wording in known:
        want = runs(wording)
        if len(want & own) >= 0.75 * len(want) and all(x in own for x in want if re.search(licenses.VERSION, x)):
            found[name] = max(found.get(name, 0), len(want & own) / len(want))
    return found


def test_licences_are_found_and_told_apart(spark, docs, empty):
    rng, known = random.Random(4), licenses.wordings()
    table = [(name, f"{text(rng, 37 * (i % 9))} {wording}. {text(rng, 50)}") for i, (name, wording) in enumerate(known)]
    table += [("MIT", wording.replace("without restriction", "with no limits").upper()) for name, wording in known if name == "MIT" and len(wording) > 500]
    table += [("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"), (None, "under the Apache License, Version 1.1"), (None, "the license of the software is not known")]
    rows = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(table)], "doc_id long, text string")
    got = defaultdict(dict)
    for r in licenses.scan(rows).collect():
        got[r.doc_id][r.license] = r.containment
    for i, (name, content) in enumerate(table):
        # The licence itself and nothing else, contained as much as a plain count says.
        assert got[i] == ({name: plain_licences(content, known)[name]} if name else {}), (name, content)
    two = f"{known[0][1]} {text(rng, 9)} {dict(known)['Unlicense']}"
    assert {r.license for r in licenses.scan(spark.createDataFrame([(1, two), (1, two)], "doc_id long, text string")).collect()} == {known[0][0], "Unlicense"}
    assert licenses.scan(docs).count() == 0 and licenses.scan(empty).count() == 0


def test_aliases_share_decisions_and_an_allow_wins(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.Example.com/en/x", ""), (2, "https://b.org/1", link.format("http://a.example.com/en/x")), (3, "https://c.org/2", link.format("https://b.org/1")),
        (4, "https://d.org/1", '<meta http-equiv="refresh" content="0; url=http://www.example.com/en/y">'), (5, "https://d.org/1#part", link.format("http://q.net/fr/1")),
        (6, None, None), (7, "no scheme", ""), (8, "http://x.net/frost", ""), (9, "http://net/es/?q", ""),
    ]
    rules = spark.createDataFrame(queries.URL_RULES, "rule string, verdict string")
    got = {r.page_id: r for r in url_filters.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow", 9: "block"}
    assert (got[1].host, got[1].path, got[1].rule, got[6].host, got[8].rule) == ("a.example.com", "/en/x", "example.com/en/", "", None)


def test_links_lead_to_rules_of_addresses_that_are_no_pages(spark):
    link = '<meta http-equiv="refresh" content="0; url={}">'
    targets = {
        "http://a.org/1": ("http://c.org/bad/1", "block"), "http://b.org/1": ("//c.org/bad/good/1", "allow"), "http://c.org/x/1": ("../bad/2", "block"),
        "http://c.org/new": ("bad/page.html", "block"), "http://c.org": ("./bad/3", "block"), "http://c.org/q": ("?id=2", "block"),
        "http://c.org/q?id=2": ("/x/../bad/4", "block"), "http://c.org/y": ("mailto:c.org/bad/", None), "http://c.org/z": ("/go?u=http://c.org/bad/", None),
        "http://c.org/bad": ("#bad/", None), "http://c.org/w/": ("../../../bad/5", "block"), "http://c.org/x/y/v": ("..", None),
        "http://d.org/1": ("http://e.org/p?a=1&amp;b=2", "block"), "http://e.org/p?a=1&b=2": ("http://c.org/bad/6", "block"),
    }
    pages = [(i, url, link.format(target)) for i, (url, (target, _)) in enumerate(targets.items())]
    rules = spark.createDataFrame([("c.org/bad/", "block"), ("c.org/bad/good/", "allow")], "rule string, verdict string")
    got = {r.page_id: r for r in url_filters.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {url: got[i].group_verdict for i, url, _ in pages} == {url: verdict for url, (_, verdict) in targets.items()}
    assert all(got[i].verdict == (targets[url][1] or "allow") for i, url, _ in pages)


def test_toxic_texts_score_higher_on_unseen_rows(spark, empty):
    rng = random.Random(6)
    # Invented insults, so that no real ones are needed.
    table = [(i, f"{text(rng, 60)} {rng.choice(['zzorg', 'vlumpf', 'quixel'])} {text(rng, 60)}" if i % 4 == 0 else text(rng, 120)) for i in range(800)]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(600, 800))
    assert toxicity.score(empty, toxicity.learn(empty, labels)).count() == 0


def test_language_model_counts_and_base(spark, docs, rows, empty):
    got = mixing.score(docs, docs["doc_id"].isNotNull()).collect()
    seen = defaultdict(int)
    tokens = [(i, [*(x or "").encode().lower().split(), None]) for i, x, *_ in rows]
    for i, words in tokens:
        for w in words if i is not None else []:
            seen[w] += 1
    total = sum(seen.values())
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and by_id[0].train_tokens == total
    for i, words in tokens:
        base = sum(np.log10((seen.get(w, 0) + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert by_id[i].base_score == pytest.approx(base) and by_id[i].n_known == sum(w in seen for w in words)
    assert mixing.score(empty, empty["doc_id"].isNotNull()).count() == 0
    # Learnt from one text, whose end has been seen once.
    assert {r.n_known for r in mixing.score(docs.where("doc_id in (3, 103)"), docs["text"] == "one two").collect()} == {1, 3}


def test_every_word_of_a_long_text_is_scored(spark):
    rng = random.Random(3)
    words = [rng.choice(WORDS) for _ in range(24_000)]
    docs = spark.createDataFrame([(i, " ".join(words[: 6_000 * i]), None, None) for i in (1, 2, 4)], DOCS)
    short, middle, long = (r.score for r in mixing.score(docs, docs["doc_id"].isNotNull()).orderBy("doc_id").collect())
    # Words drawn alike cost alike, wherever they are.
    assert middle == pytest.approx(2 * short, rel=0.1) and long == pytest.approx(4 * short, rel=0.1)


def test_weights_are_learnt_from_all_texts(spark):
    # A task's weights count by what it has seen; where none has seen any, the first ones stay.
    rows = [(0, 1.0, 3.0), (0, 5.0, 1.0), (1, 9.0, 0.0)]
    assert mixing.mean_weights(spark.createDataFrame(rows, mixing.LEARNT), np.array([[0.5], [0.25]])).tolist() == [[2.0], [0.25]]


@pytest.mark.parametrize("scale", ["sf001", "sf01"])
def test_language_model_beats_word_frequencies_on_unseen_texts(spark, scale, request):
    scores = queries.language_model_scores(spark, request.getfixturevalue(scale)).where("held_out")
    model, base = scores.selectExpr("sum(score) / sum(n_tokens)", "sum(base_score) / sum(n_tokens)").first()
    assert model > base + 0.2


def test_bits_of_words_form_a_tree():
    tree = mixing.Tree(np.arange(1000, 0, -1.0))
    at, sizes = tree.steps(np.arange(1000))
    words = np.split(tree.bits[at], np.cumsum(sizes)[:-1])
    # No code begins another one, and the corpus's odds add up to at most one word.
    codes = sorted("".join(map(str, x)) for x in words)
    assert len(set(codes)) == 1000 and not any(b.startswith(a) for a, b in zip(codes, codes[1:], strict=False))
    right = 1 / (1 + np.exp(np.where(tree.bits, -tree.odds, tree.odds)))
    total = np.exp(np.add.reduceat(np.log(right), tree.starts)).sum()
    assert 0.95 < total <= 1 + 1e-5


def test_counts_of_what_a_text_has_said():
    rng = np.random.default_rng(1)
    keys, bits = rng.integers(0, 9, 300), rng.integers(0, 2, 300)
    got = np.concatenate([mixing.said(keys, bits), mixing.said(keys, bits, every=True)])
    for i, key in enumerate(keys):
        before, every = bits[:i][keys[:i] == key], bits[keys == key]
        assert [*got[:, i]] == [(before == 0).sum(), (before == 1).sum(), (every == 0).sum(), (every == 1).sum()]


def test_vocabulary_drops_white_space():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = "Ünï  cöde x ́y\tΣΑΣ ΣΑΣ. <|endoftext|>a 12 3's\r\n\x0b日本 é \U0001f600"
    by_word = [i for w in odd.encode().split() for i in tokenizer.encode(w.decode(), add_special_tokens=False).ids]
    assert by_word == tokenizer.encode(odd, add_special_tokens=False).ids


@pytest.mark.parametrize("plain", [False, True])
def test_ids_of_words_equal_those_of_the_tokenizer(plain):
    rng = random.Random(4)
    letters = "abcdeéßΣσςİıǅﬁ漢字'sdtmrelv0123.,!?-_<|>&#ñÅǺe\u0301\u0130\x00🙂"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(30_000)]
    made += [*WORDS, "<|endoftext|>", "a<|endoftext|>b", "<|ENDOFTEXT|>", "don't", "WE'LL", "x" * 3000, "</w>", "a</w>"]
    with open(queries.word_vocabulary(), encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = plain
    table = id_bytes(vocabulary, plain)
    for word in made:
        if word.split() == [word]:
            assert np.frombuffer(table[word.encode()], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word
