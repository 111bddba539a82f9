"""Text operators against brute force, exact round trips and held-out data, on made-up rows."""

import collections
import math
import os
import random
import re
import time
import zlib
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from slipwise.llm import fingerprints, language_model, licences, neighbours, packing, pieces, pseudonyms, quality, secret_scan

DOCS = "doc_id long, text string, spans string, n_chars long"  # the last two clash with results
random.seed(3)
WORDS = ["".join(random.choices("abcdeéß", k=5)) for _ in range(400)]
BASE = random.choices(WORDS, k=120)


def near(i):
    changed = list(BASE)
    for _ in range(i % 9):
        changed[random.randrange(120)] = f"new{i}"
    return " ".join(changed)


ROWS = [(i, near(i), "x", 1) for i in range(40)]
ROWS += [(100 + i, " ".join(random.choices(WORDS, k=60)), None, None) for i in range(30)]
ROWS += [(200, None, None, None), (201, "", None, None), (202, " \n", None, None), (203, "two words", None, None), (204, "Two  WORDS", None, None)]
ROWS += [(300, " ".join(random.choices(WORDS, k=9000)), None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def brute_force_components(rows):
    sets = {}
    for key, text, *_ in rows:
        found = (text or "").lower().split()
        sets[key] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    root = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root, sets


def test_packing_fills_sequences_without_gaps(docs, empty, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    assert len({r["doc_id"] for r in rows}) == len(ROWS)
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(filled) <= sum(r["length"] for r in rows) / 512 * 1.1 + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_pieces_of_documents_have_the_tokenizers_ids(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    odd = ["", "A b\0c \0", "É é e\u0301 \u0301x", "<|endoftext|> x<|startoftext|>y", "don't 1234 &&& a\x0bb\x1cc\u2028d\u00a0e", "ab, " * 5000]
    texts = {i: text or "" for i, text, *_ in ROWS} | dict(enumerate(odd, 1000))
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    found = collections.defaultdict(list)
    for r in packing.pack_documents(table, path, capacity=512).collect():
        found[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for i, text in texts.items():
        ids = np.array([*own.encode(text, add_special_tokens=False).ids, 0], "<u4")
        cut = [ids[at : at + 512] for at in range(0, len(ids), 512)]
        assert sorted(found[i]) == [(n, 512 * n, len(part), zlib.crc32(part.tobytes())) for n, part in enumerate(cut)]


def test_a_full_token_memory_starts_afresh(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    small, large = packing.TokenIds(path, most=500), packing.TokenIds(path)
    for _, text, *_ in ROWS:
        text = (text or "").encode()
        assert small.encode([text])[0].tolist() == large.encode([text, b""])[0].tolist()


def test_pieces_equal_the_vocabularys_own_encoder(tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own, known = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Pieces(path)
    texts = [text or "" for _, text, *_ in ROWS] + ["  a", "a  b ", "a\n\tb", "😀 é　x", " " * 7 + "x" + " " * 20]
    texts += [" " * n for n in range(40)] + ["a" + " " * 100_000 + "b", "x" * 3000]
    for text, ids in zip(texts, known.encode([text.encode() for text in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(text)
        assert known.decode(ids) == text.encode()


def test_fingerprints(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = {key: text or "" for key, text, *_ in ROWS}
    order = sorted(texts)
    import hashlib

    for key, after in zip(order, order[1:] + order[:1], strict=True):
        text, half = texts[key], len(texts[key]) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        assert rows[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[key]["fingerprint"] == fingerprints.fingerprint(text.encode())
        assert 0 <= rows[key]["near_edited"] <= 1


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=600, block_rows=40).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    true = {(q, int(i)) for q in range(0, 1500, 20) for i in np.argsort(-scores[q])[:10]}
    assert len(found) == 750 and len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(true)


def test_language_model_base_score_and_gain(docs):
    rows = language_model.score_texts(docs, F.col("doc_id") % 7 == 0).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {key: len((text or "").split()) + 1 for key, text, *_ in ROWS}
    assert all(r["score"] < 0 and r["n_known"] <= r["n_tokens"] for r in rows)
    kept = [r for r in rows if r["held_out"] and r["doc_id"] < 40]
    assert sum(r["score"] for r in kept) > 1.2 * sum(r["base_score"] for r in kept)


def test_language_model_learns_which_word_follows_which(spark):
    # Made-up texts in which each long word has two that follow it.
    words = [f"{a}{b}{c}tion" for a in ("ab", "mar", "sel") for b in ("i", "o", "u") for c in ("ca", "ni", "ra")]
    dice = random.Random(5)

    def walk(size: int) -> list[str]:
        places = [dice.randrange(len(words))]
        while len(places) < size:
            places.append((places[-1] * 2 + dice.randrange(2)) % len(words))
        return [words[i] for i in places]

    new = [walk(30) for _ in range(10)]
    texts = [walk(40) for _ in range(300)] + new + [dice.sample(text, len(text)) for text in new]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] / r["n_tokens"] for r in language_model.score_texts(docs, F.col("doc_id") >= 300).collect()}
    for i in range(300, 310):
        # One of two words needs 0.3 digits, one of 27 needs 1.4.
        assert score[i] > -0.5 and score[i + 10] < -1.2


def test_language_scores_do_not_depend_on_layout_and_the_base_is_right(docs, empty):
    apart = F.col("doc_id") % 7 == 0
    for common in (400_000, 50):
        one, other = (
            {r["doc_id"]: r for r in language_model.score_texts(d, apart, common_words=common).collect()}
            for d in (docs.coalesce(1), docs.repartition(7, F.col("doc_id") * 31))
        )
        assert all(math.isclose(one[i]["score"], other[i]["score"], rel_tol=1e-4) for i in one)
    tokens = {i: [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text, *_ in ROWS}
    seen = collections.Counter(t for i, own in tokens.items() if i % 7 for t in own)
    total = sum(seen.values())
    for i, own in tokens.items():
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own)
        assert abs(one[i]["base_score"] - base) < 1e-6
        assert (one[i]["n_known"], one[i]["train_tokens"]) == (sum(seen[t] > 0 for t in own), total)
    assert language_model.score_texts(empty, apart).count() == 0


def test_language_model_leaves_no_shuffled_data_of_its_tables(spark, docs):
    folders = [Path(f.getPath()) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled() -> set[str]:
        return {path.name for folder in folders for path in folder.rglob("shuffle_*.data")}

    before = shuffled()
    kept = language_model._keep(docs.groupBy("doc_id").count(), "counts")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:  # Spark deletes in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert kept.count() == len(ROWS)


def test_quality_keeps_good_text(spark):
    rows = [(i, " ".join(random.choices(WORDS, k=80))) for i in range(300)] + [(i, " ".join(f"{w.upper()}!!" for w in random.choices(WORDS, k=80))) for i in range(300, 400)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.resample(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("kept").collect()}
    assert len(kept & set(range(300))) >= 290 and len(kept - set(range(300))) <= 5


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "Q7" * 8  # made up for the test
    text = f"é password = 'hunter2hunter2' {key} auth bearer zK8vQ2mX9pL4wR7tY1nB6 secret: short"
    table = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    spans = secret_scan.scan_secrets(table).orderBy("doc_id").collect()
    assert [text[s["start"] : s["end"]] for s in spans[0]["spans"]] == ["password = 'hunter2hunter2", key, "zK8vQ2mX9pL4wR7tY1nB6"]
    masked = secret_scan.redact_secrets(table).orderBy("doc_id").collect()
    assert key not in masked[0]["text"] and masked[1]["text"] is None


def test_secrets_of_letters_alone_are_found():
    for key in (b"qzvkwxjhpfgybtmd", b"QzVkwXjHpFgyBtMdRcLs"):  # made up for the test
        text = b"log in with auth bearer " + key + b" and wait"
        spans = secret_scan.find_spans(text, secret_scan.Novelty(), 0.7, 48)
        assert [text[start:end] for _, start, end, _ in spans] == [key]
    text = b"the key is read by authorizationRequestRepository and nothing else"
    assert secret_scan.find_spans(text, secret_scan.Novelty(), 0.7, 48) == []


def test_pseudonyms_keep_formats_and_links(spark):
    text = "card 4041894974608795 ip 42.144.35.254 on 2024-02-29, not 2001-02-30 or 4041894974608796"  # made up for the test
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(1, text), (2, text), (3, None)], "doc_id long, text string"), "k").orderBy("doc_id").collect()
    assert rows[0]["text"] == rows[1]["text"] and rows[2]["text"] is None
    assert [f["kind"] for f in rows[0]["found"]] == ["card", "ip", "date"]
    assert "2001-02-30" in rows[0]["text"] and "4041894974608796" in rows[0]["text"] and "42.144" not in rows[0]["text"]
    moved = spark.range(10_000).select(pseudonyms._permute_digits(F.lpad(F.col("id").cast("string"), 4, "0"), "k", "t"))
    assert moved.distinct().count() == 10_000


def rest_by_97(account):
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def test_pseudonyms_of_accounts_social_numbers_and_month_first_dates(spark):
    # Made up for the test: published example accounts, numbers never issued to anyone, and near misses.
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606"]
    left = ["DE88370400440532013000", "666-12-3456", "123-00-4567", "13/25/1990", "02/30/2001"]
    text = f"Pay {accounts[0]} NOW or {accounts[1]}, {accounts[2]}. 219-09-9999 on 12/25/1990; not {', '.join(left)}"
    table = spark.createDataFrame([(1, text, "x"), (2, text, None)], "doc_id long, text string, found string")
    first, second = pseudonyms.pseudonymise(table, "k").orderBy("doc_id").collect()
    assert first["text"] == second["text"]
    assert [(f["kind"], f["value"]) for f in first["found"]] == [*(("iban", a) for a in accounts), ("social", "219-09-9999"), ("late_date", "12/25/1990")]
    assert all(value in first["text"] for value in left)
    for found in first["found"]:
        old, new = found["value"], found["pseudonym"]
        assert old != new and old not in first["text"] and new in first["text"]
        assert ["0" if c.isdigit() else c for c in old] == ["0" if c.isdigit() else c for c in new]
        assert found["kind"] != "iban" or rest_by_97(new.replace(" ", "")) == 1


def test_late_dates_and_social_numbers_are_permuted(spark):
    day = F.date_add(F.lit("1999-01-01").cast("date"), F.col("id").cast("int"))
    dates = spark.range(3000).where(F.day(day) > 12).select(F.date_format(day, "MM/dd/yyyy").alias("old"))
    moved = [r[0] for r in dates.select(pseudonyms._month_first_date(F.col("old"), "k")).collect()]
    assert len(set(moved)) == len(moved) > 1000
    assert all(int(m[3:5]) > 12 and datetime.strptime(m, "%m/%d/%Y") for m in moved)
    number = F.concat_ws("-", F.lpad((F.col("id") % 665 + 1).cast("string"), 3, "0"), F.lit("07"), F.lpad((F.col("id") + 1).cast("string"), 4, "0"))
    numbers = [r[0] for r in spark.range(5000).select(pseudonyms._social(number, "k")).collect()]
    assert len(set(numbers)) == 5000
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in numbers)


DECLARED = {
    "abc\nReleased under the MIT License.": (1, "MIT"),
    "Licensed under the Apache License, Version 2.0.": (0, "Apache-2.0"),
    "Copyright 2020 Example Ltd. This file is licensed under the Apache License, Version 2.0; see the file for more.": (0, "Apache-2.0"),
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": (0, "LGPL-2.1"),
    "Licensed under the GNU General Public License, version 2.": (0, "GPL-2.0"),
    "This work is licensed under the GNU General Public License, version 3.": (0, "GPL-3.0"),
    "The server is released under the GNU Affero General Public License, version 3.": (0, "AGPL-3.0"),
    "x\ny\nThis package is distributed under the terms of the Mozilla Public License 2.0.": (2, "MPL-2.0"),
    "The code is released under the ISC License.": (0, "ISC"),
    "Licensed under CC BY-NC 4.0.": (0, "CC-BY-NC-4.0"),
    "Photos are licensed under CC BY-SA 4.0.": (0, "CC-BY-SA-4.0"),
    "It is released under the BSD 2-Clause License.": (0, "BSD-2-Clause"),
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge": (0, "MIT"),
    "We discussed the Apache License at lunch.": None,
    "A driving license is required.": None,
    "The MIT professor released a paper under the bridge.": None,
    "GNU is an animal of the general public zoo.": None,
    "": None,
}


def test_licences(spark):
    rows = [(i, text, "x") for i, text in enumerate([*DECLARED, None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = licences.find_licences(table).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(i, *d) for i, d in enumerate(DECLARED.values()) if d}
    assert all(0.6 <= r["probability"] <= 1 for r in found)
    assert licences.find_licences(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    "word", "telecommunications responsibilities internationalization recommendations-list administrativamente gouvernementales".split()
)
def test_ordinary_long_words_are_no_secrets(word):
    text = f"We were told that the key {word} were discussed at length during the meeting.".encode()
    assert secret_scan.find_spans(text, secret_scan.Novelty(), 0.7, 48) == []


def plain_base_spans(text):
    """The three formats by themselves, in code points."""
    kinds = {
        "assign": (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = [(m.start(), n, m.end(), kind) for n, (kind, (p, group, least)) in enumerate(kinds.items()) for m in re.finditer(p, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_known_formats_equal_a_plain_search(spark, empty):
    rng = random.Random(9)  # credentials are made up from these parts
    parts = ["password", "Token", "API_key", "apikey", '"', "'", " ", ":", "=", "abcd", "0123456789abcdef", "AKIA", "QWERTY12", "é", "\n", "."]
    texts = dict(enumerate("".join(rng.choices(parts, k=40)) for _ in range(400)))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS)
    for row in secret_scan.scan_secrets(table).collect():
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] != "novel"]
        assert spans == plain_base_spans(texts[row["doc_id"]])
    assert secret_scan.scan_secrets(empty).count() == 0
