"""Vector codes, document fingerprints and spelling variants, compared with brute force on small tables built here.
All vectors, texts and words are made up for the tests."""
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerflow.llm import codes, fingerprints, spelling

VECTORS = "vec_id bigint, embedding array<double>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """The same quantisation with every distance taken."""
    x = np.floor(np.array([v for _, v in rows]) * codes.SCALE).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign():
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = x[code[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    return (*assign(), books)


def test_codes_match_all_distances(spark):
    rng = np.random.default_rng(3)
    good = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (300, 12)))]
    good += [(300 + i, good[7][1]) for i in range(3)] + [(303, [0.0] * 12)]  # copies tie
    odd = [(900, None, 1, ""), (901, [None] * 12, 1, ""), (902, [float("nan")] + [0.0] * 11, 1, ""), (903, [float("inf")] * 12, 1, "")]
    table = spark.createDataFrame([(i, v, i % 3 or None, "own") for i, v in good] + odd, VECTORS).repartition(5)
    got, books = codes.compress_vectors(table, parts=4, entries=6, rounds=3, keep=["label", "code"])
    rows = {r[0]: r for r in got.collect()}
    code, error, expected_books = plain_codes(good, 4, 6, 3)
    assert (books == expected_books).all() and len(rows) == len(good)
    for (i, _), c, e in zip(good, code, error):
        assert list(rows[i][3]) == c.tolist() and rows[i].error == e and rows[i][2] == "own"
    near = codes.restore_vectors(code, books)
    assert np.abs(near - np.array([v for _, v in good])).mean() < 0.2


def test_codes_of_few_short_and_huge_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], None, ""), (1, [1.0, 2.0, 3.0], None, ""), (None, [1e300], None, ""), (2, [], None, "")]
    got, books = codes.compress_vectors(spark.createDataFrame(rows, VECTORS), parts=2)
    assert books.shape == (2, 4, 2) and got.count() == 4 and got.where("error <> 0").isEmpty()
    got, books = codes.compress_vectors(spark.createDataFrame([], VECTORS))
    assert got.isEmpty() and books.size == 0


def chosen_positions(hashes, window):
    """Winnowing by its definition: the smallest hash of every window, the rightmost of equal ones."""
    upper = [h >> 32 for h in hashes]
    spans = [range(i, min(i + window, len(hashes))) for i in range(max(1, len(hashes) - window + 1))]
    return sorted({min(span, key=lambda i: (upper[i], -i)) for span in spans})


def test_fingerprints_choose_by_definition(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(6)}" for _ in range(n)) for n in (1, 2, 3, 4, 9, 60, 400, 3000)]
    texts += ["the same " * 50, " \n lead  and\ttrail ", "日本語 text", "Ünï 💧 x y z"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    words = [t.replace("日本語", "日 本 語").lower().split() for t in texts]
    grams = [(n, i, *(w[i : i + 3] + [None] * 3)[:3]) for n, w in enumerate(words) for i in range(max(1, len(w) - 2))]
    hashed = spark.createDataFrame(grams, "n int, i int, a string, b string, c string").withColumn("h", F.xxhash64("a", "b", "c"))
    by_text = {}
    for r in hashed.orderBy("n", "i").collect():
        by_text.setdefault(r.n, []).append(r.h)
    for n, r in enumerate(df.select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()):
        places = chosen_positions(by_text[n], fingerprints.WINDOW)
        assert [(f.position, f.hash) for f in r.f] == [(i, by_text[n][i]) for i in places]


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    shortest = fingerprints.GRAM + fingerprints.WINDOW - 1
    rows = []
    for _ in range(60):
        shared = prose(shortest)
        rows.append((f"{prose(rng.randrange(30))} {shared} {prose(rng.randrange(30))}", f"{prose(rng.randrange(30))} {shared.upper()} {prose(9)}"))
    df = spark.createDataFrame(rows, "a string, b string").select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"])
    assert df.where(fingerprints.likeness(F.col("a.hash"), F.col("b.hash")) == 0).isEmpty()


def test_fingerprints_of_empty_texts(spark):
    df = spark.createDataFrame([(None,), ("",), (" \n",), ("a b c d",)], "text string").select(fingerprints.fingerprint(F.col("text")).alias("f"))
    assert [len(r.f) for r in df.collect()] == [0, 0, 0, 1]
    alike = df.select(fingerprints.likeness(F.col("f.hash"), F.array().cast("array<bigint>")).alias("x"), fingerprints.as_text(F.col("f")).alias("t"))
    assert [r.x for r in alike.collect()] == [1, 1, 1, 0] and alike.first().t == "[]"


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


@pytest.mark.parametrize("small_level", [0, 100_000])
def test_variants_match_all_pairs(spark, monkeypatch, small_level):
    monkeypatch.setattr(spelling, "SMALL_LEVEL", small_level)
    rng = random.Random(8)
    counts = Counter({"".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))): rng.randrange(2, 30) for _ in range(250)})
    long = "".join(rng.choice("abc") for _ in range(200))
    for word in (long, long[:90] + long[91:], long[:150] + "x" + long[151:], "x" + long, long[:48], long[:49], long[:20] + long[21:49], "aaaaa", "aaaaaa"):
        counts[word] = rng.randrange(3, 30)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 5
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    assert got.keys() == n.keys()
    form = {}
    for w in n:
        near = [v for v in n if one_edit_apart(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n[w], len(near), form[w], n.get(form[w]))
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        assert got[w].root == root


def test_words_of_texts(spark):
    text = "Don't STOP Été×naïve 123\x00end ŁódźÿZ"
    row = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(
        F.transform(spelling.words_of(F.col("text")), spelling.lower_ascii).alias("w")
    ).collect()
    assert row[0].w == ["don", "t", "stop", "Été×naïve", "end", "ód", "ÿz"] and row[1].w is None and row[2].w == []
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
