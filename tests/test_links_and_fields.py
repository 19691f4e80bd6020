"""Paths between indexes and fields of raw documents, against plain Python."""

import json
import random
from collections import defaultdict

from indexflow.functions.fields import field_types
from indexflow.jobs import configs
from indexflow.operators.impact import shortest_paths


def _distances(links):
    """Breadth-first search from every node."""
    onward = defaultdict(set)
    for a, b in links:
        onward[a].add(b)
    out = set()
    for start in list(onward):
        seen, level, n = {start}, {start}, 0
        while level:
            level, n = {b for a in level for b in onward[a]} - seen, n + 1
            seen |= level
            out |= {(start, b, n) for b in level}
    return out


def test_shortest_paths_with_cycles(spark):
    rng = random.Random(6)
    links = [(f"i{rng.randrange(30)}", f"i{rng.randrange(30)}") for _ in range(45)] + [("i1", "i2")] * 3 + [("chain0", "chain1")]
    links += [(f"chain{i}", f"chain{i + 1}") for i in range(9)] + [("chain9", "chain0")]
    frame = spark.createDataFrame([*links, (None, "i1"), ("i1", None)], "a string, b string")
    got = [tuple(r) for r in shortest_paths(frame, "a", "b").collect()]
    assert len(got) == len(set(got)) and set(got) == _distances(links)
    assert shortest_paths(frame.limit(0), "a", "b").count() == 0


def test_reload_impact_of_all_stage_lists(spark, tables):
    bad = {r.config_id for r in configs.validate_stage_configs(spark, tables).collect()}
    links = []
    for row in spark.read.parquet(f"{tables}/stage_configs.parquet").collect():
        published = {}
        for stage in json.loads(row.config_text)["stages"] if row.config_id not in bad else []:
            if stage["type"] == "Extract":
                published[stage["outputView"]] = stage["input"]
            elif stage["inputView"] in published:
                links.append((published[stage["inputView"]], stage["output"]))
    assert links and {tuple(r) for r in configs.index_reload_impact(spark, tables).collect()} == _distances(links)


def _walk(value, path, found):
    for item in value if isinstance(value, list) else []:
        _walk(item, path, found)
    if isinstance(value, dict):
        if path is not None:
            found.add((path, "object"))
        for key, item in value.items():
            _walk(item, key if path is None else f"{path}.{key}", found)
    elif value is not None and not isinstance(value, list):
        found.add((path, {bool: "boolean", str: "string"}.get(type(value), "number")))


def _types(texts):
    docs = defaultdict(int)
    for text in texts:
        found = set()
        try:
            value = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            _walk(value, None, found)
        for key in found:
            docs[key] += 1
    return {(p, t, n, sum(q == p for q, _ in docs)) for (p, t), n in docs.items()}


def test_field_types(spark, tables):
    # Made-up documents with nested arrays, dotted and empty keys, and texts that are no object.
    texts = ['{"a": {"b": 1}, "a.b": "x"}', ' {"a": [[1, [2.5, null]], {"b": [true]}], "": {"": 1e99}}\n', '{"deep": ' + '{"x": ' * 30 + "[]" + "}" * 31,
             "[1]", '{"a": 1} {}', "", None, '{"cut', "{}", '{"a": null, "b": [], "c": [{}], "big": 123456789012345678901234567890}']
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in field_types(frame, "text").collect()} == _types(texts)
    assert field_types(frame.limit(0), "text").count() == 0
    texts = [r.config_text for r in spark.read.parquet(f"{tables}/stage_configs.parquet").collect()]
    assert {tuple(r) for r in configs.document_field_types(spark, tables).collect()} == _types(texts)
