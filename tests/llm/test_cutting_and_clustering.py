"""Infilling, clustering and repeated passages against plain versions, on rows made up for these tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slipwise.llm import clustering, infilling, repeats

DOCS = "doc_id long, text string, place string, output string"  # the last two clash with results


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- fill in the middle -----------------------------------------------------------


def plain_infilling(doc_id, text):
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    a, b, c, d = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return n, "plain", None, None, text
    one, two = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = text[:one], text[one:two], text[two:]
    if d % 100 < 20:
        return n, "spm", one, two - one, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", one, two - one, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_a_plain_version_and_restores_every_text(spark):
    rng = random.Random(4)
    letters = "ab <>PSM\n" + "éß漢字😀"
    rows = [(i, "".join(rng.choices(letters, k=rng.randrange(60))), "x", None) for i in range(400)]
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "a<M>b", None, None), (None, "no id", None, None)]
    rows += [(1003, "漢" * 5000 + "a" * 300_000 + "é漢" * 7000, None, None)] * 2
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = infilling.fill_in_middle(docs).withColumn("restored", infilling.restore(F.col("output"), F.col("form")))
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    wanted = sorted(((i, *plain_infilling(i, text), text or "") for i, text, *_ in rows), key=repr)
    assert got == wanted
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_rank_index_is_exact_with_few_segments():
    widths = np.random.default_rng(1).choice([1, 2, 3], p=[0.9, 0.06, 0.04], size=200_000)
    widths[50_000:90_000] = 3
    offsets = np.concatenate([[0], np.cumsum(widths)])
    index = infilling.RankIndex(offsets)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert index.residuals.dtype == np.int8 and len(index.starts) < 200


# --- clustering -------------------------------------------------------------------


def plain_clusters(rows, clusters, rounds):
    kept = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha(f"2:{i}"))[:clusters]]

    def assign():
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for i, v in kept.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in far.items()}

    for _ in range(rounds):
        nearest = assign()
        for number in range(len(centroids)):
            members = [kept[i] for i, (c, _) in nearest.items() if c == number]
            if members:
                centroids[number] = [sum(part) // len(members) for part in zip(*members, strict=True)]
    return assign(), centroids


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, np.round(rng.normal(i % 4, 1, 64), 1).tolist()) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(9)]  # copies tie, also as first centroids
    nan, inf = float("nan"), float("inf")
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [nan] * 64), (304, [inf] + [0.0] * 63), (305, [None] + [0.0] * 63), (306, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    assigned, described = clustering.cluster_vectors(table, clusters=12, rounds=3)
    wanted, centroids = plain_clusters(rows, 12, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == wanted
    for r in described.collect():
        distances = [d for c, d in wanted.values() if c == r["cluster"]]
        assert (r["centroid"], r["members"], r["inertia"]) == (centroids[r["cluster"]], len(distances), sum(distances))


def test_clusters_of_few_rows_or_none(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [9e30] * 64)], "vec_id long, embedding array<double>")
    assigned, described = clustering.cluster_vectors(table)
    assert [tuple(r) for r in assigned.collect()] == [(1, 0, 0)]  # the other one's distances fit no long
    assert described.count() == 1
    assigned, described = clustering.cluster_vectors(table.limit(0))
    assert assigned.count() == described.count() == 0


# --- repeated passages ------------------------------------------------------------


def plain_repeats(rows, length):
    first = {}
    texts = [(i, (text or "").split()) for i, text, *_ in rows]
    for i, words in texts:
        if i is not None:
            for at in range(len(words) - length + 1):
                window = tuple(words[at : at + length])
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - length + 1 if i is not None else 0):
            if first[tuple(words[at : at + length])] < i:
                gone.update(range(at, at + length))
        out.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(out, key=repr)


def made_up_passages():
    rng = random.Random(6)
    words = ["w" + str(i) for i in range(300)] + ["A", "a"]
    passages = [rng.choices(words, k=k) for k in (12, 13, 14, 20, 60, 200)] + [["same"] * 40]
    rows = []
    for i in range(300):
        text = []
        for _ in range(rng.randrange(5)):
            text += rng.choices(words, k=rng.randrange(20))
            passage = rng.choice(passages)
            start = rng.randrange(len(passage))
            text += passage[start : start + rng.randrange(5, 80)]
        rows.append((i, " \n".join(text), "x", None))
    rows += [(400 + i, " ".join(passages[5]), None, None) for i in range(50)]
    rows += [(500, " ".join(passages[4]), None, None), (500, " ".join(passages[5]), None, None)]  # one id, two texts
    rows += [(600, None, None, None), (601, "", None, None), (602, " \t", None, None), (None, " ".join(passages[5]), None, None)]
    rows += [(603, " ".join(rng.choices(words, k=90_000) + passages[4]), None, None)] * 2
    return rows


@pytest.mark.parametrize(("partitions", "shuffled"), [(1, 1), (5, 64)])
def test_removed_passages_equal_brute_force(spark, partitions, shuffled):
    """With many shuffle partitions, common passages are hot keys and take the other path."""
    rows = made_up_passages()
    docs = spark.createDataFrame(rows, DOCS).repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffled))
    try:
        found = repeats.remove_repeats(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in found), key=repr)
    assert got == plain_repeats(rows, 13)
    assert all(r["n_removed"] == sum(p["end"] - p["start"] for p in r["repeats"]) for r in found)


def test_no_documents_have_no_repeats(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
