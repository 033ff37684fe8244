"""The dataset manifest and the tokenizer alignment against plain versions, on small tables made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drivewise.llm import alignment, merkle
from drivewise.llm.tokens import byte_alphabet

DOCS = "doc_id long, source string, lang string, n_chars long, text string, hash string, at int, n int, branch string, block string, pairs string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def plain_proofs(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree of sixteen and, for each leaf, the siblings before and after its path on every level."""
    steps, where = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i : i + 16] for i in range(0, len(leaves), 16)]
        for path, i in zip(steps, where, strict=True):
            run = runs[i // 16]
            path.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        where, leaves = [i // 16 for i in where], [h(*run) for run in runs]
    return leaves[0], steps


@pytest.fixture(scope="module")
def rows():
    """Invented rows: sources of many sizes, nulls in all columns, repeated rows and ids, odd texts."""
    rng, found = random.Random(3), []
    for source, size in [("Z", 1), ("a", 16), ("é", 17), (None, 33), ("", 2), ("-", 300), *((f"s{i}", 1) for i in range(30))]:
        found += [(rng.randrange(10**6), source, rng.choice(["de", None]), rng.choice([3, None]), rng.choice(["Abc Ä", "", None, "x\n"])) for _ in range(size)]
    return [*found, found[20], found[20], (found[30][0], found[30][1], "en", 1, "other"), (None, "a", None, None, None)]


@pytest.mark.parametrize("depth", [0, 1, 3])
def test_manifest_equals_a_plain_tree(spark, rows, depth):
    received = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    docs = spark.createDataFrame([(*x, "c", 1, 2, "d", "e", "f") for x in rows], DOCS).repartition(7)
    got = Counter(tuple(x) for x in merkle.verify(docs, received, depth).collect())
    sources = sorted({x[1] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for source in sources:
        own = sorted((x for x in rows if x[1] == source), key=lambda x: (x[0] is not None, x[0] or 0, plain_leaf(x)))
        trees.append((own, *plain_proofs(list(map(plain_leaf, own)))))
    root, ends = plain_proofs([subroot for _, subroot, _ in trees])
    want = Counter()
    for (own, subroot, proofs), end in zip(trees, ends, strict=True):
        for row, proof in zip(own, proofs, strict=True):
            text = row[4].lower() if row[0] is not None and row[0] % 3 == 0 and row[4] is not None else row[4]
            folded = plain_leaf((*row[:4], text))
            for before, after in proof + end:
                folded = h(before, folded, after)
            want[row[0], plain_leaf(row), subroot, root, h(*(x + y for x, y in proof + end)), folded, folded == root] += 1
            assert (folded == root) == (text == row[4])
    assert got == want


def test_manifest_of_little(spark):
    none = spark.createDataFrame([], DOCS)
    assert merkle.verify(none, F.col("text")).collect() == []
    leaf = plain_leaf((5, None, None, None, "one"))
    (row,) = merkle.verify(spark.createDataFrame([(5, None, None, None, "one", *[None] * 6)], DOCS), F.col("text")).collect()
    assert tuple(row) == (5, leaf, leaf, leaf, h(), leaf, True)


ODD_TEXTS = [
    "Plain words, don't they?", "", None, " ", "  two  spaces ", "tab\tand\nlines\n\n", "<|endoftext|> <s></s> <unk>", "<0x41>", "▁", "naïve Ünïcode ß 漢字 🙂🙂",
    "a", " ", "ﬁ ligature", "x" * 5000, "é combining", "12345 67,890.12", "\r\n", "\x00 null byte", "Plain words, don't they?",
]


def plain_alignment(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int], list[tuple[int, int]]]]:
    """Groups of ids and their overlapping pairs, by walking along both sides."""
    if not text:
        return []
    alphabet = byte_alphabet()
    sides = [
        [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
        [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := b.id_to_piece(i)) else p.replace("▁", " ").encode()) for i in b.encode(text)],
    ]
    if any(b"".join(x for _, x in side) != b" " + text.encode() for side in sides):
        return []
    owner = [[k for k, (_, x) in enumerate(side) for _ in x] for side in sides]
    found, start = [], 0
    for end in range(1, len(owner[0]) + 1):
        if end == len(owner[0]) or all(x[end] != x[end - 1] for x in owner):
            links = sorted({(owner[0][i], owner[1][i]) for i in range(start, end)})
            tokens = [[side[k][0] for k in sorted({x[i] for i in range(start, end)})] for side, x in zip(sides, owner, strict=True)]
            found.append((*tokens, [(sides[0][i][0], sides[1][j][0]) for i, j in links]))
            start = end
    return found


def test_alignment_equals_a_walk_along_both_sides(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("abcdeß ,.\n1é漢", k=rng.randint(1, 300))) for _ in range(60)] + ["word " * 20_000]
    docs = spark.createDataFrame([(i, x, None, None, "clash", "clash") for i, x in enumerate(texts)], "doc_id long, text string, n_a int, count string, block string, pairs string")
    got = {x.doc_id: tuple(x)[1:] for x in alignment.align(docs.repartition(3), *files).collect()}
    found = [plain_alignment(x, a, b) for x in texts]
    counts = Counter(link for groups in found for *_, links in groups for link in links)
    most = Counter()
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    assert sum(map(bool, found)) > 60
    for i, groups in enumerate(found):
        links = [x for *_, own in groups for x in own]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in x[:2]) for x in groups)
        sums = sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)
        sizes = [sum(len(x[side]) for x in groups) for side in (0, 1)]
        assert got[i] == (*sizes, len(groups), len(links), *sums, h(written) if written else ""), texts[i][:50]
    assert alignment.align(docs.where("false"), *files).collect() == []


def test_texts_of_a_task_are_aligned_in_blocks_of_a_million_bytes(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, "漢字 words " * 10_000) for i in range(15)], "doc_id long, text string").coalesce(1)
    found = alignment.aligned(docs, *(os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    # Each text has 130,000 bytes.
    assert sorted(x["count"] for x in found.groupBy("block").count().collect()) == [7, 8]
