"""Exact duplicates, vector codes and dataset manifests, against plain
computations on small made-up rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm import exact_duplicates, merkle, queries, vector_codes


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def digest(text):
    return sha256(text.encode()).hexdigest()


TEXTS = ["Same Text", "same text", "SAME text ", None, "", "É", "é", "word " * 50_000, "WORD " * 50_000, "\x00 odd"]


@pytest.mark.parametrize("table_bytes", [32_000_000, 60])
def test_exact_duplicates_match_a_dictionary(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(exact_duplicates, "TASK_BYTES", 500)
    texts = TEXTS + [f"text {i % 40}" for i in range(300)] + ["copy"] * 400
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "copy", "x", 1), (None, "alone", "x", 1), (5, "É", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string, key int").repartition(5)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, digest(text)) for i in ids]
    got = [tuple(row) for row in exact_duplicates.exact_duplicates(docs, table_bytes).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    """``vectors`` by id: codes, errors and codebooks, trying every entry."""
    cut = {i: np.floor(np.array(v, float) * 256).astype(int).reshape(parts, -1).tolist() for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else entry for k, entry in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_match_trying_every_entry(spark):
    draw = np.random.default_rng(3)
    rows = [[float(np.float32(x)) for x in row] for row in draw.normal(size=(300, 8))]
    rows += rows[:9] + [[0.0] * 8, [1.0] * 8, [-1.0] * 8, [100.25] * 8]  # copies, ties and an outlier
    odd = [None, [], [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    short = {500 + i: v[:3] for i, v in enumerate(rows[:20])}
    table = spark.createDataFrame([(i, v, None if i % 3 else 1, "x") for i, v in [*enumerate(rows + odd), *short.items()]],
                                  "vec_id long, embedding array<float>, label int, code string").repartition(4)
    codes, books = vector_codes.compress(table, parts=4, entries=16)
    got = {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()}
    expected, plain_books = plain_codes(dict(enumerate(rows)), 4, 16, 2)
    padded, short_books = plain_codes({i: v + [0.0] for i, v in short.items()}, 4, 16, 2)
    assert got == expected | padded
    assert books[8].tolist() == plain_books and books[3].tolist() == short_books
    codes, books = vector_codes.compress(table.limit(0))
    assert codes.count() == 0 and not books


def test_pivots_prune_but_never_change_the_nearest_entry():
    draw = np.random.default_rng(1)
    parts, entries = draw.integers(-9, 9, (2000, 2)), draw.integers(-9, 9, (40, 2))
    pivots = vector_codes.spread_pivots(entries[None], 4)[0]
    to_pivots = np.sqrt(((parts[:, None] - pivots) ** 2).sum(-1))
    index, best = vector_codes.nearest_entries(parts, to_pivots, entries, pivots)
    every = ((parts[:, None] - entries) ** 2).sum(-1)
    assert (index == every.argmin(1)).all() and (best == every.min(1)).all()


def test_embedding_codes_of_a_folder(spark, tmp_path):
    draw = np.random.default_rng(2)
    vectors = {i: [float(np.float32(x)) for x in draw.normal(size=32)] for i in range(90)}
    spark.createDataFrame([(i, v, [None, 1, 2][i % 3]) for i, v in vectors.items()] + [(99, None, 1)],
                          "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, books = plain_codes(vectors, 16, 64, 2)
    digest_of_books = digest(",".join(str(x) for book in books for entry in book for x in entry))
    by_label = [sum(e for i, (_, e) in codes.items() if i % 3 == k) for k in range(3)]
    assert {tuple(r) for r in queries.embedding_codes(spark, str(tmp_path)).collect()} == {
        (i, "".join(f"{k:02x}" for k in code), error, by_label[i % 3], digest_of_books) for i, (code, error) in codes.items()}


def plain_tree(nodes):
    """Root of a list of digests, and for each the siblings to the left and right by level."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            start = at // 16 * 16
            beside[leaf].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 16])))
            place[leaf] = at // 16
        nodes = [digest("".join(nodes[at:at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0], beside


def test_manifest_matches_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "a": 17, "big": 4700, "é": 256, "z": 257} | {f"s{i}": 1 for i in range(15)}
    leaves = {}
    for source, size in sizes.items():
        for _ in range(size):
            leaves[len(leaves)] = (source, digest(f"row {len(leaves)}"))
    rows = [(i, source, leaf, digest("other") if i % 5 == 0 else leaf, "x") for i, (source, leaf) in leaves.items()]
    got = {r["doc_id"]: r for r in merkle.manifest(spark.createDataFrame(
        rows, "doc_id long, source string, leaf string, held string, tree string").repartition(7)).collect()}
    by_source = {}
    for i, (source, leaf) in leaves.items():
        by_source.setdefault(source, []).append((i, leaf))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in by_source[s]]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    assert len(got) == len(leaves)
    for source, above in zip(order, upper):
        subroot, beside = trees[source]
        for (i, leaf), below in zip(by_source[source], beside):
            folded = digest("other") if i % 5 == 0 else leaf
            for left, right in below + above:
                folded = digest(left + folded + right)
            assert tuple(got[i]) == (i, leaf, subroot, root, "".join(a + b for a, b in below + above), folded, i % 5 != 0)


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, leaf string, held string"
    one = merkle.manifest(spark.createDataFrame([(None, None, "aa", "aa")], schema)).collect()
    assert [tuple(r) for r in one] == [(None, "aa", "aa", "aa", "", "aa", True)]
    large = 2**60 + 1
    rows = merkle.manifest(spark.createDataFrame([(large, "s", "b" * 64, "b" * 64), (None, "s", "a" * 64, "a" * 64), (large, "s", "c" * 64, "c" * 64)], schema))
    assert {(r["doc_id"], r["root"], r["verified"]) for r in rows.collect()} == {
        (i, digest("a" * 64 + "b" * 64 + "c" * 64), True) for i in (None, large)}
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0
    texts = spark.createDataFrame([(None, "é", 12), ("", None, None)], "a string, b string, n int")
    assert [r[0] for r in texts.select(merkle.record_digest("a", "b", F.col("n"))).collect()] == [digest("-2:é2:12"), digest("0:--")]
