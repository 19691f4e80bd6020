"""Deduplication, quality, mixing and tokens against plain Python, on small made-up documents with odd rows."""

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from indexflow.llm import bpe, exact_dedup, mixing, quality, repeats, simhash, token_counts

# Made-up texts: copies that differ in blanks, near copies, empties, a null, control strings and a passage that repeats.
PASSAGE = " ".join(f"shared{i} word" for i in range(12))
LONG = " ".join(f"w{i * 7919 % 1000}" for i in range(3000))
TEXTS = [
    "a  b\tc", "a b c", " a b c", "", None, " ", "\n\t", LONG, LONG + " tail", LONG, f"one {PASSAGE} two", f"three {PASSAGE} four",
    PASSAGE + PASSAGE, "été déjà vu 東京 😀", "x<|endoftext|>y", "It's  we'll \n ok", "aaaa" * 60, "A B C", "word",
]
SCHEMA = "doc_id long, text string, source string, kept string, id string, print string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x", "y", "z") for i, t in enumerate(TEXTS)]
    rows += [rows[0], rows[8], (None, "no id", "a", None, None, None), (None, "a b c", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.mark.parametrize("fields", [exact_dedup.FIELDS, ((3, 2), (1, 1))])  # the second collides for most texts of one length
def test_exact_copies(docs, nothing, fields):
    groups = {}
    for i, t in pairs(docs):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs, fields=fields).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_chunk_hashes_combine():
    text = os.urandom(10_000)
    assert len({exact_dedup.polynomial_hash(text, 2**31 - 1, 257, n) for n in (7, 100, 10_000)}) == 1


def test_simhash_groups(docs, nothing):
    def value(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        k = min(3, len(words))
        h = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]), 42) for i in range(len(words) - k + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = [(i, value(t)) for i, t in pairs(docs)]
    got = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert set(got) == set(rows)
    component = {i: i for i, _ in rows if i is not None}
    for _ in rows:
        for i, v in rows:
            for j, w in rows:
                if i is not None and j is not None and (v ^ w).bit_count() <= 2:
                    component[i] = component[j] = min(component[i], component[j])
    assert all(got[i, v] == component[i] for i, v in rows if i is not None)
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_copies_under_null_and_repeated_ids(spark, nothing):
    # Made-up texts: six that differ, each with a near copy (other case) and under ids that are null, repeated or its own.
    text = lambda k: " ".join(f"t{k}w{i}" for i in range(50))
    ids = {0: (None, None), 1: (None, None), 2: (None, 7), 3: (7, 7), 4: (7, None), 5: (9, 8)}
    rows = [(i, t, "a", None, None, None) for k, both in ids.items() for i, t in zip(both, (text(k), text(k).upper()), strict=True)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.text.lower(), r.doc_id) for r in kept.collect()), key=str)
    assert got == sorted(((text(k), min((i for i in both if i is not None), default=None)) for k, both in ids.items()), key=str)
    assert simhash.drop_near_duplicates(docs.where("doc_id > 7")).collect()[0].doc_id == 8
    assert simhash.drop_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("bucket_pairs", [0, 64])
def test_close_fingerprints_are_all_linked(spark, max_bits, bucket_pairs):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 20).tolist()
    values = sorted({b ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in (0, 1, 2, 3, 4)})
    rows = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)), i) for i, v in enumerate(values)], "print long, node long")
    parent = list(range(len(values)))
    for i, v in enumerate(values):
        for j in range(i):
            if (v ^ values[j]).bit_count() <= max_bits:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    links = simhash.close_fingerprints(rows, max_bits, bucket_pairs)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == parent


def without_repeats(rows):
    """Of each text: id, bytes, bytes and runs removed, and what is left, found string by string."""
    seen, want = set(), set()
    for i, text in sorted(set(rows), key=lambda p: (p[0] is None, p[0] or 0, 0)):
        b = text.encode()
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 99):
            gone[at : at + 100] |= b[at : at + 100] in seen
            seen.add(b[at : at + 100])
        runs = int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())
        want.add((i, len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone])))
    return want


def kept_texts(frame):
    return {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in frame.collect()}


@pytest.mark.parametrize("hot", [0, repeats.HOT_TRIGGER])
def test_repeated_passages(docs, nothing, hot):
    assert kept_texts(repeats.remove_repeats(docs, hot_trigger=hot)) == without_repeats(pairs(docs))
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("hot", [10, repeats.HOT_TRIGGER])
def test_a_line_in_ever_different_surroundings(spark, hot):
    line = "This line stands in every document of the made-up corpus, and what is around it is never the same twice. Never."
    around = lambda i, side: " ".join(hashlib.md5(f"{side}{i}{n}".encode()).hexdigest() for n in range(3))
    rows = [(i, f"{around(i, 'a')} {line} {around(i, 'b')}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = repeats.common_triggers(docs.withColumnRenamed("doc_id", "doc"), sampled=1)
    assert 0 < found.count() < repeats.COMMON_TRIGGERS  # their phrases do not meet in one task
    assert kept_texts(repeats.remove_repeats(docs, hot_trigger=hot, sampled=1)) == without_repeats(rows)


def test_tokens_equal_the_library(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    content = bpe.vocabulary_file(path)
    rows = docs.select("text", bpe.encode(F.col("text"), content).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), content)).collect()
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids and r.back == (r.text or "")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(i, len(ids := library.encode(t, add_special_tokens=False).ids), sha(",".join(map(str, ids))), sha(t)) for i, t in pairs(docs)]
    assert sorted(map(tuple, bpe.token_digests(docs, path).collect()), key=str) == sorted(want, key=str)
    assert bpe.token_digests(nothing, path).count() == 0
    path = os.path.join(folder, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    counts = sorted(((r.doc_id or -1), r.n_tokens) for r in token_counts.count_tokens(docs, path).collect())
    assert counts == sorted(((i or -1), len(library.encode(t, add_special_tokens=False).ids)) for i, t in pairs(docs))
    transducer = token_counts.Transducer(bpe.vocabulary_file(path))
    for text in filter(None, TEXTS):
        assert len({token_counts.count_text(transducer, text, n) for n in (3, 50, 10**6)}) == 1


def test_long_texts_are_counted_chunk_by_chunk(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = sorted(map(tuple, token_counts.count_tokens(docs, path).collect()), key=str)
    dealt, count = [], token_counts._count_chunks
    monkeypatch.setattr(token_counts, "_count_chunks", lambda texts, *a: dealt.append(texts.count()) or count(texts, *a))
    for chunk_chars in (7, 1000):
        assert sorted(map(tuple, token_counts.count_tokens(docs, path, chunk_chars=chunk_chars).collect()), key=str) == want
    assert dealt == [docs.where(f"length(text) > {n}").count() for n in (7, 1000)]


def test_mix_meets_its_targets(spark, docs, nothing):
    rows = [(i, "w " * (i % 90 + 1), f"s{i % 4}" if i % 7 else None, None, None, None) for i in range(4000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert (got.taken <= 3 * got["size"]).all()
    sums = got.fillna({"source": "~"}).groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert (abs(sums.taken / sums.target - 1) < 0.01).all() and (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(nothing).count() == 0


def shared_by_weight(sizes, weights=(5, 2, 1), most=3):
    """Each source's words in the mix: what one cannot take goes to the others by weight."""
    of = dict(zip(sorted(sizes), [weights[i % len(weights)] for i in range(len(sizes))], strict=True))
    full, left = set(), sum(sizes.values())
    while True:
        level = left / sum(w for s, w in of.items() if s not in full)
        over = {s for s, w in of.items() if s not in full and w * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else w * level for s, w in of.items()}
        full |= over
        left -= sum(most * sizes[s] for s in over)


@pytest.mark.parametrize("repeats_of_d", [1, 40])  # with one, source "d" can't give its share
def test_mix_keeps_weights_and_length(spark, repeats_of_d):
    # Source "a" has short documents, "b" long ones, and the others both.
    lengths = {"a": range(5, 60), "b": range(200, 2000, 37), "c": range(5, 2000, 41), "d": range(5, 2000, 83)}
    rows = [(f"{s}{k}-{n}", "w " * n, s) for s, many in lengths.items() for k in range(repeats_of_d if s == "d" else 30) for n in many]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id string, text string, source string")).toPandas()
    by_source = mix.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    want = shared_by_weight(by_source["size"].to_dict())
    for source, row in by_source.iterrows():
        assert row.target == pytest.approx(want[source]) and row.taken == pytest.approx(want[source], rel=0.01)
    log, plain = np.log(mix["size"]), by_source.taken / by_source["size"]
    before, after = np.average(log, weights=mix["size"]), np.average(log, weights=mix.taken)
    alike = np.average(log, weights=mix["size"] * mix.source.map(plain))  # one rate for all documents of a source
    assert abs(after - before) < 0.05 < abs(alike - before)


def test_mix_takes_rows_without_an_id_by_their_text(spark):
    # Made-up texts under no id, one repeated id and ids beyond 2^53, some of the rows repeated.
    rows = [((None, 7, 2**60 + i)[i % 3], f"t{i % 2500} " * (i % 40), f"s{i % 2}", str(i), None, None) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    mix = mixing.mix_sources(docs).groupBy("source", "doc_id").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).toArrow().to_pylist()
    assert sum(r["taken"] > 0 for r in mix) > 1500
    words, times = {}, {}
    for r in mixing.take_mix(docs).select("doc_id", "text", "source", "kept").collect():
        words[r.source, r.doc_id] = words.get((r.source, r.doc_id), 0) + len(r.text.split())
        times[r.kept] = times.get(r.kept, 0) + 1
    assert words == {(r["source"], r["doc_id"]): r["taken"] for r in mix if r["taken"]} and max(times.values()) <= 3
    for source, target in {r["source"]: r["target"] for r in mix}.items():
        assert abs(sum(n for (s, _), n in words.items() if s == source) / target - 1) < 0.01


def test_quality_is_learnt_from_other_documents(spark, nothing):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = quality.document_quality(spark, tables)
    assert scores.where("score is null or isnan(score) or score < 0 or score > 1").isEmpty()
    right = scores.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    assert {r.score for r in quality.score_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(nothing, labels).count() == 0
