"""The stages of the corpus pipeline on documents whose columns are named like helper columns, odd rows among them."""

from collections import Counter

import pytest

import corpus_pipeline

HELPERS = ("_id", "_source", "_text", "_copies", "_rows", "_hash", "_times", "_number", "_copy", "_sha", "_of", "_print", "_kept",
           "id", "kept", "print", "row", "n", "stats", "word.s", "ba`ck", "number", "size", "count", "component", "key")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels: long texts are good, short ones are not."""
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.range(400).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    text = lambda i: " ".join(f"word{i * 31 + k}" for k in range(60 if i % 2 else 1)) + "!!#$ 00" * (i % 2 == 0)
    rows = [(i, text(i), "abc"[i % 3]) for i in range(400)]
    rows += [(1000 + i, text(i).replace(" ", "  "), "a") for i in range(1, 40, 2)]  # exact copies
    rows += [(2000 + i, text(i).upper(), None) for i in range(1, 40, 2)]  # near copies
    rows += [rows[1], rows[3], (None, text(5001), "a"), (None, text(5003), "b"), (7, text(5005), "c"), (3000, None, "a"), (3001, "", None), (3002, " ", "b")]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{h.replace('`', '``')}` string" for h in HELPERS)
    return spark.createDataFrame([(*r, *(f"{i} {h}" for h in HELPERS)) for i, r in enumerate(rows)], schema).repartition(3)


def test_stages_return_every_column_unchanged(spark, docs, tables):
    rows = Counter(map(tuple, docs.collect()))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, tables)
        assert out.schema.simpleString() == docs.schema.simpleString()
        found = kept[name] = Counter(map(tuple, out.collect()))
        assert found and set(found) <= set(rows)
        if name != "mixing":
            assert all(n <= rows[r] for r, n in found.items())
        assert stage(spark, docs.limit(0), tables).collect() == []
    assert {r[0] for r in kept["quality"] if r[0] is not None and r[0] < 400} == set(range(1, 400, 2))
    plain = lambda t: " ".join((t or "").split(" ")) if (t or "").strip() else t or ""
    texts = lambda found: Counter(" ".join(r[1].split()) if r[1] and r[1].strip() else plain(r[1]) for r in found.elements())
    assert texts(kept["exact copies"]) == dict.fromkeys(texts(rows), 1)
    near = Counter(t.lower().strip() for t in texts(kept["near duplicates"]).elements() if "word" in t and len(t) > 50)
    assert near == dict.fromkeys({t.lower() for t in texts(rows) if "word" in t and len(t) > 50}, 1)
    assert max(kept["mixing"].values()) <= 6 and all((r[1] or "").strip() for r in kept["mixing"])


def test_last_stage_and_whole_run(spark, docs, tables):
    docs.write.mode("overwrite").parquet(f"{tables}/documents.parquet")
    tokens = corpus_pipeline.run(spark, tables).collect()
    assert tokens and all(r.n_tokens == len(r.ids) > 0 for r in tokens)
    assert {r.doc_id for r in tokens} <= {r.doc_id for r in docs.select("doc_id").collect()}
    everything = corpus_pipeline.encode(spark, docs, tables)
    assert everything.columns == ["doc_id", "source", "n_tokens", "ids"] and everything.count() == docs.count()
