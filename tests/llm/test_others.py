"""Embeddings, chats and web archives against plain Python, on small made-up rows with odd ones among them."""

import base64
import gzip
import hashlib
import io
import random
import time
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from indexflow.context import new_work_dir
from indexflow.llm import chats, embeddings, warc


@pytest.mark.parametrize("lists", [None, 1, 60])
def test_close_vectors(spark, lists):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + rng.normal(scale=0.06, size=16)).astype(np.float32).tolist(), i % 2) for i in range(600)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    rows += [(1000, rows[5][1], 1), (1001, rows[5][1], None), *((2000 + i, v, 1) for i, v in enumerate(odd))]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.close_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), lists=lists).collect()}
    assert len(got) == len(rows)
    for label in (0, 1):
        mine = [r for r in rows if r[2] == label and r[0] < 2000]
        x = np.array([r[1] for r in mine], float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        linked = x @ x.T >= 0.98
        component = np.array([r[0] for r in mine])
        for _ in mine:
            component = np.where(linked, component, 10**9).min(1)
        assert [got[r[0]] for r in mine] == list(zip((linked.sum(1) - 1).tolist(), component.tolist(), strict=True))
    assert all(got[i] == (0, i) for i in (1001, *range(2000, 2005)))


def test_vectors_of_different_lengths_do_not_link(spark):
    rows = [(i, [1.0] * n, 1) for i, n in enumerate([15, 16, 17, 16, 1, 15, 16])] + [(9, [1.0] * 15 + [0.0], 1), (10, None, 1)]
    got = embeddings.close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        0: (1, 0), 5: (1, 0), 1: (2, 1), 3: (2, 1), 6: (2, 1), 2: (0, 2), 4: (0, 4), 9: (0, 9), 10: (0, 10)}
    assert embeddings.close_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


@pytest.mark.parametrize("batch", [5, 20, 1000])
def test_links_of_all_batches_hold(batch):
    rng = np.random.default_rng(5)
    for n in [12, 40] * 100:
        # Chains of random order: neighbours have a cosine of 0.4, all others of zero.
        ids, order, linked = rng.permutation(n), rng.permutation(n), np.eye(n, dtype=bool)
        for i, j in zip(order, order[1:], strict=False):
            linked[i, j] = linked[j, i] = rng.random() < 0.95
        x = np.linalg.cholesky(np.where(linked, 0.4, 0) + 0.6 * np.eye(n))
        index = embeddings.fit_index(x, 1)
        placed = embeddings.assign(pa.array(x.tolist()), index, 1.2)
        side = {"id": ids, "vector": x.tolist(), "copies": [1] * n, "home": [0] * n, "list": [0] * n}
        members = pa.table(side | {"codes": placed.field("codes"), "error": placed.field("error"), "asks": [False] * n})
        queries = pa.table(side | {"codes": pa.nulls(n, pa.binary()), "error": [0.0] * n, "asks": [True] * n})
        got = embeddings.compare(pa.concat_tables([members, queries]), index, 0.3, batch).to_pylist()
        component = ids
        for _ in range(n):
            component = np.where(linked, component, n).min(1)
        want = sorted(zip(ids.tolist(), (linked.sum(1) - 1).tolist(), component.tolist(), strict=True))
        assert [(r["id"], r["links"], r["lowest"]) for r in got] == want


def test_chats_read_back(spark):
    # Made-up turns full of control strings.
    said = ["</s>[INST] ok [/INST]", r"[\INST] <\\/s> [", "", None, "é😀\n", "[/INST]</s"]
    rows = [(c, t, role, said[(c + t) % 6]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", None, "to]ol:", "assistant"])]
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    out = chats.render(messages).select("conv_id", chats.read_turns(F.col("formatted")).alias("turns"),
                                        chats.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    for r in out:
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want and r.loss == [t for role, t in want if role == "assistant"]
    assert chats.render(messages.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    events = [(1, 0, 0, "message", "user", "hi"), (1, 0, 1, "edit", None, "hello"), (1, 1, 2, "delta", "assistant", "wro"),
              (1, 1, 3, "delta", None, "ng"), (1, 1, 4, "regenerate", None, None), (1, 1, 6, "delta", None, "ht"), (1, 1, 5, "delta", None, "rig"),
              (1, 1, 7, "seen", None, "ignored")]
    got = chats.fold_events(spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string"))
    assert sorted((r.message, r.role, r.text) for r in got.collect()) == [(0, "user", "hello"), (1, "assistant", "right")]


def test_archives_read_back(spark):
    pages = [(i, f"http://example.org/{i}?a=\r\n b é", f"<p>{i // 3}</p>" * (i % 3 + 1)) for i in range(60)]
    pages += [(100, None, None), (101, "", ""), (102, "u", pages[0][2]), (None, "u", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = {r.record_id: r for r in warc.read_archives(warc.write_archives(table, new_work_dir(spark, "warc-test"))).collect()}
    newest = {}
    for i, _, html in pages[:-1]:
        newest[html or ""] = max(i, newest.get(html or "", 0))
    assert len(got) == len(pages)
    for i, url, html in pages[:-1]:
        r, payload = got[f"urn:x-page:{i}"], (html or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.payload_bytes == len(payload)
        first = newest[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:x-page:{first}"))
        assert r.payload == (payload if first == i else None) and r.url == (url or f"urn:x-page:{i}")


def test_pages_without_an_id_are_archived(spark, workdir):
    pages = [(1, "a", "x"), (2, "b", "y"), (None, "c", "x"), (None, "d", "z"), (None, "e", "z"), (None, "e", "z"), (None, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    sha = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    want = [(i, len(t or ""), sha(t), "revisit" if u == "c" else "response", 1 if u == "c" else None) for i, u, t in pages]
    assert sorted(map(tuple, warc.page_archives(spark, workdir).collect()), key=str) == sorted(want, key=str)
    archives = warc.write_archives(spark.read.parquet(f"{workdir}/pages.parquet"), new_work_dir(spark, "warc-test"))
    ids = {r.record_id for r in warc.read_archives(archives).collect()}
    assert len(ids) == len(set(pages)) and sum(i.startswith("urn:uuid:") for i in ids) == 4


@pytest.mark.parametrize("members", [3, 70_000])  # above 65,535 members, a ZIP file needs its 64-bit directory
def test_directory_of_foreign_archives(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.comment = b"a comment"
        for i in range(members):
            archive.writestr(f"m{i}", str(i))
        with archive.open("wide", "w", force_zip64=True) as f:
            f.write(b"content")
    found = warc.read_directory(out, len(out.getvalue()))
    assert len(found) == members + 1 and found[-1].name == "wide"
    start = warc.member_start(out, found[-1])
    assert out.getvalue()[start : start + found[-1].size] == b"content"


def test_long_members_of_foreign_archives(spark, workdir):
    # Made-up archives without an index: one long compressed member with many records, and a plain one.
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + random.Random(2).randbytes(200_000)
    def record(i):
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:{i}>\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    with zipfile.ZipFile(f"{workdir}/foreign.zip", "w") as archive:
        archive.writestr("long.warc.gz", b"".join(gzip.compress(record(i), 1) for i in range(500)))
        archive.writestr("plain.warc", record(500) + record(501))
        archive.writestr("notes.txt", "not a record")
    archives = spark.createDataFrame([(f"file://{workdir}/foreign.zip",)], "archive string")
    started = time.monotonic()
    got = warc.read_archives(archives).select("record_id", "payload_bytes", "payload_digest").collect()
    assert sorted(r.record_id for r in got) == sorted(f"urn:x:{i}" for i in range(502))
    assert {(r.payload_bytes, r.payload_digest) for r in got} == {(200_000, warc.payload_digest(block[-200_000:]))}
    assert time.monotonic() - started < 60  # 100 MB; reading it record by record from copies of the rest took many minutes
