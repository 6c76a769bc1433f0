"""Corpus operators on small tables built here, compared with brute force, round trips or held-out rows.
All texts are made up for the tests."""
import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerflow.llm import bpe, language, leaks, near, quality, repeats, sharding, vectors, warc
from layerflow.workspace import new_run_folder

DOCS = "doc_id bigint, text string, shard string, removed_lines string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def prose(rng, n, stem="w"):
    return " ".join(f"{stem}{rng.randrange(4000)}" for _ in range(n))


def odd_rows():
    """Ordinary texts, copies, a repeated row, an empty, a blank and a NULL text, and a long one."""
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(1, 150)) + "\n" + prose(rng, 20) for _ in range(30)]
    texts += [texts[3], texts[3], texts[4] + " more", "", "  \n ", None, prose(rng, 9000), "Ünïcödé 'll 12  \n\n x"]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    return rows + rows[:1]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def smallest(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_shards_hold_every_row_once(spark, docs, none):
    got = sharding.write_shards(docs, new_run_folder(spark, "test-shards"), 5, bucket_bytes=2000).collect()
    assert Counter((r.document.doc_id, r.document.text, r.document.shard) for r in got) == Counter(
        (i, t, s) for i, t, s, _ in odd_rows()
    )
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.write_shards(none, new_run_folder(spark, "test-shards"), 5).count() == 0


def test_slots_are_given_without_moving_documents(spark):
    rows = spark.createDataFrame([(0, 1, 0, "a"), (0, 0, 0, "b"), (0, 0, 1, "c")], "shard int, bucket bigint, place int, document string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sharding.with_slots(rows)
        assert {(r.document, r.slot) for r in got.collect()} == {("b", 0), ("c", 1), ("a", 2)}
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_one_more_shard_moves_rows_only_there(spark):
    ids = spark.range(500)
    moved = ids.select(sharding.shard_of(ids.id, 9).alias("a"), sharding.shard_of(ids.id, 10).alias("b")).collect()
    assert all(r.b in (r.a, 9) for r in moved) and any(r.b == 9 for r in moved)


@needs_vocabulary
@pytest.mark.parametrize("chunk", [1 << 16, 300])
def test_encoding_equals_whole_text_and_decodes(spark, docs, none, chunk):
    rows = docs.union(spark.createDataFrame([(900, "z" * 2000 + " end", "a", "b")], DOCS))
    encoded = bpe.encode(rows, VOCABULARY, chunk_chars=chunk, overlap=60)
    assert encoded.columns == [*docs.columns, "token_ids"]
    with open(VOCABULARY, "rb") as f:
        whole = bpe._encoding(f.read(), bpe.SPLIT_PATTERN)
    got = encoded.withColumn("back", bpe.decode(spark, "token_ids", VOCABULARY)).collect()
    assert len(got) == len(odd_rows()) + 1
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == whole.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    assert bpe.encode(none, VOCABULARY).count() == 0


def test_copies_of_a_long_text_are_cut_once(spark):
    texts = spark.createDataFrame([("long text " * 100,)] * 50 + [("other text " * 100,)], "text string")
    chunks = bpe.chunks_of(texts, 300, 60).collect()
    assert sorted(r.start for r in chunks) == [0, 0, 300, 300, 600, 600, 900, 900]
    assert {len(r.part) for r in chunks if not r.last} == {360}


def test_archives_round_trip(spark):
    html = ["<p>é</p>\r\n\r\nx", "<p>é</p>\r\n\r\nx", "", None, "other", "WARC/1.1\r\n\r\n"]
    pages = [(i, None if i == 4 else f"http://a/{i}\r\n", h) for i, h in enumerate(html)]
    folder = new_run_folder(spark, "test-archives")
    warc.write_streams(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{folder}/streams")
    index = warc.split_records(spark, f"{folder}/streams", f"{folder}/records")
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(got) == len(pages)
    for i, _, h in pages:
        payload, r = (h or "").encode(), got[f"<urn:page:{i}>"]
        last = max(j for j, _, x in pages if (x or "") == (h or ""))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload) and (r.record_type == "response") == (i == last)
        assert r.refers_to == (None if i == last else f"<urn:page:{last}>")
        assert r.payload is None if i != last else bytes(r.payload) == payload


def test_inflate_reads_members_and_small_blocks():
    data = gzip.compress(b"one") + gzip.compress(b"two")
    assert b"".join(warc.inflated(iter([data[i : i + 5] for i in range(0, len(data), 5)]))) == b"onetwo"


def test_language_of_held_out_texts(spark, none):
    rng = random.Random(2)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["krzyk", "wzgorz", "szczyt", "brzeg"]}
    rows = [(" ".join(rng.choices(w, k=8)), k) for k, w in words.items() for _ in range(20)]
    model = language.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    assert model.predict("ipsum lorem")[0] == "aa" and model.predict("szczyty wzgorze")[0] == "bb"
    asked = spark.createDataFrame([("dolor",), (None,), ("12 !",), ("½ ² Ⅷ",)], "text string")
    got = [tuple(r.x) for r in asked.select(language.identify(spark, "text", model).alias("x")).collect()]
    assert got[0][0] == "aa" and 0.5 < got[0][1] <= 1 and got[1:] == [("und", 0.0)] * 3
    assert language.train(none.withColumnRenamed("shard", "lang")).predict("dolor") == ("und", 0.0)


def test_quality_sample_keeps_good_texts(spark, none):
    rng = random.Random(3)
    rows = [(i, prose(rng, 80) if i % 5 else "!! ## ".join(["BUY", "NOW"] * 30)) for i in range(300)] + [(300, None), (301, "")]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 300, 2)], "doc_id bigint, quality int")
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    target, others = quality.draw_labels(labels)
    weighed = texts.select("doc_id", quality.log_weight(spark, "text", quality.log_ratios(texts, target)).alias("log_weight"))
    kept = {r.doc_id for r in quality.resample(weighed, others).where("kept").collect()}
    assert kept >= {i for i in range(300) if i % 5} and not kept & set(range(0, 300, 5))
    assert quality.resample(weighed, others, k=10).where("kept").count() == 10
    unlabelled = quality.draw_labels(labels.limit(0))
    assert quality.log_ratios(none, unlabelled[0]).tolist() == [0] * quality.BUCKETS


def test_kth_largest(spark):
    values = spark.createDataFrame([(float(v % 700) / 7,) for v in range(3000)], "value double")
    ordered = sorted((v % 700 / 7 for v in range(3000)), reverse=True)
    assert [quality.kth_largest(values, k) for k in (1, 5, 1500, 3000)] == [ordered[k - 1] for k in (1, 5, 1500, 3000)]


def test_simhash_groups_match_all_pairs(spark, docs, none, monkeypatch):
    import xxhash

    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))

    prints = {i: slow(t) for i, t, *_ in odd_rows()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = smallest(prints, linked)
    got = near.near_groups(docs).collect()
    assert len(got) == len(odd_rows())
    assert all(r.print % (1 << 64) == prints[r.doc_id] and r.component_id == want[r.doc_id] for r in got)
    assert near.near_groups(none).count() == 0
    left = near.keep_one_of_each(spark, docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_long_lists_of_fingerprints_are_compared_in_blocks(monkeypatch):
    rng, base = np.random.default_rng(1), 0x1234567890ABCDEF
    prints = np.unique([base ^ int(sum(1 << int(b) for b in rng.integers(0, 32, 3))) for _ in range(90)])
    monkeypatch.setattr(near, "BLOCK", 16)
    _, blocks = near.compare_lists(np.zeros(len(prints), np.int64), prints, 4)
    linked = set()
    for left, right in blocks:
        a, b = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
        linked |= {(a[i], b[j]) for i, j in zip(*near.close_pairs(a, b, 4))}
    want = {(a, b) for a in prints for b in prints if int(a ^ b).bit_count() <= 4 and a <= b}
    assert {(min(p), max(p)) for p in linked} == want


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 12))
    rows = [v.tolist() for v in np.r_[base, base[:30] + 0.12 * rng.standard_normal((30, 12)), base[:5], 3 * base[:2]]]
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf")] * 12]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id bigint, embedding array<float>")
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    want = smallest(range(len(rows) + len(odd)), [(a, b) for a, b in zip(*np.nonzero(close)) if a < b])
    for slice_rows in (8192, 20):
        got = vectors.vector_groups(table, slice_rows=slice_rows).collect()
        assert len(got) == len(rows) + len(odd)
        for r in got:
            assert r.n_links == (close[r.vec_id].sum() - 1 if r.vec_id < len(rows) else 0)
            assert r.component_id == want[r.vec_id] and r.kept == (r.vec_id == want[r.vec_id])
    assert vectors.vector_groups(table.limit(0)).count() == 0


def test_leaks_are_found_copied_and_paraphrased(spark, none):
    rng = random.Random(5)
    items = [(i, prose(rng, 20, "q") + ". " + prose(rng, 4, "a")) for i in range(20)] + [(90, None), (91, "too short")]
    half = items[1][1].split(" ")
    changed = " ".join(w if i % 3 else f"other{i}" for i, w in enumerate(half[:20])) + " " + " ".join(half[20:])
    rows = [(0, prose(rng, 300) + " " + items[0][1].upper() + " " + prose(rng, 200)), (1, prose(rng, 50) + " " + changed),
            (2, prose(rng, 400)), (3, None), (4, ""), (5, "too short"), (6, prose(rng, 40000) + " " + items[2][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.kind) for r in leaks.find_leaks(table, benchmark).collect()}
    assert got == {(0, 0, "copy"), (1, 1, "paraphrase"), (6, 2, "copy")}
    assert leaks.find_leaks(none, benchmark).count() == leaks.find_leaks(table, benchmark.limit(0)).count() == 0


def test_leaks_are_found_among_the_benchmarks_own_words(spark):
    """Each document has one passage, copied or with half of its words, between words of other passages."""
    rng = random.Random(11)
    text = lambda n: " ".join(f"v{int(400 * rng.random() ** 2)}" for _ in range(n))
    items = [(i, text(rng.randrange(8, 50)) + ". " + text(4)) for i in range(120)]
    rows = []
    for i, passage in items:
        words = passage.split(" ")
        changed = set(rng.sample(range(len(words) - 4), len(words) // 2 if i % 2 else 0))
        planted = " ".join("other" if at in changed else w for at, w in enumerate(words))
        rows.append((i, f"{text(200)} {planted} {text(200)}"))
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    got = Counter("paraphrase" if r.doc_id % 2 else "copy" for r in found.collect() if r.doc_id == r.item_id)
    assert got == {"copy": 60, "paraphrase": 60}


def test_common_subsequence_matches_table():
    rng = random.Random(6)
    for _ in range(50):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(1, 25))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places = defaultdict(int)
        for i, x in enumerate(a):
            places[x] |= 1 << i
        assert leaks.common_subsequence(places, b) == table[-1][-1]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block", [1 << 21, 600])
def test_repeated_bytes_match_counts(spark, docs, none, monkeypatch, block):
    length = 60
    texts = [(t or "").encode() for _, t, *_ in odd_rows()]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for (doc_id, *_), t in zip(odd_rows(), texts):
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = True
        kept = np.frombuffer(t, np.uint8)[~covered].tobytes()
        want[doc_id, len(t), int(covered.sum()), hashlib.sha256(kept).hexdigest()] += 1
    got = repeats.remove_repeats(docs, length=length).collect()
    removed = lambda r: sum(s.end - s.begin for s in r.removed or [])
    assert Counter((r.doc_id, r.n_bytes, removed(r), r.kept_sha256) for r in got) == want
    assert repeats.remove_repeats(none).count() == 0


def test_blocks_of_one_anchor_are_compared_by_digest():
    import pandas as pd

    rng = random.Random(9)
    shared = prose(rng, 30)
    stretches = [(f"{prose(rng, 2)} {shared} {prose(rng, 2)}").encode() for _ in range(8)]
    frame = pd.DataFrame({"key": list("abcdefgh"), "low": 0, "stretch": stretches, "copies": 1})
    found, digests = [], []
    for part in (frame[:1], frame[1:]):
        f, d = repeats.mark_block(part, 50, True)
        found, digests = found + f, digests + d
    total = Counter()
    for digest, _, _, n in digests:
        total[digest] += n
    covered = defaultdict(set)
    for key, b, e in found + [(k, at, at + 50) for d, k, at, _ in digests if total[d] > 1]:
        covered[key] |= set(range(b, e))
    seen = Counter(s[i : i + 50] for s in stretches for i in range(len(s) - 49))
    for key, s in zip("abcdefgh", stretches):
        assert covered[key] == {j for i in range(len(s) - 49) if seen[s[i : i + 50]] > 1 for j in range(i, i + 50)}


def test_checksum_of_text(spark, docs):
    from pyspark.sql import functions as F

    got = docs.select("text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("c")).collect()
    assert all(r.c == zlib.crc32((r.text or "").encode()) for r in got)
