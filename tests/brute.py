"""Plain-Python versions of the jobs, written from their descriptions, to test the Spark jobs against.

They load whole tables into memory and are only meant for the small test tables.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter, defaultdict

COMMON = {"type", "name", "description", "environments", "numPartitions", "partitionBy", "params"}
EXTRACT_KEYS = COMMON | {"input", "outputView", "persist"}
LOAD_KEYS = COMMON | {"inputView", "output", "saveMode", "outputMode"}
SECRET = re.compile("pass|secret|token", re.IGNORECASE)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _text_list(v):
    return isinstance(v, list) and all(isinstance(x, str) for x in v)


def _text_obj(v):
    return isinstance(v, dict) and all(isinstance(x, str) for x in v.values())


def config_errors(config_id, text):
    """(config_id, stage_pos, stage_name, error) rows of one config text."""
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return [(config_id, None, None, "invalid_json")]
    if not isinstance(doc, dict) or not isinstance(doc.get("stages"), list):
        return [(config_id, None, None, "missing_stages")]
    out = []
    for pos, stage in enumerate(doc["stages"]):
        st = stage if isinstance(stage, dict) else {}
        name = st.get("name") if isinstance(st.get("name"), str) else "unnamed stage"
        t = st.get("type")
        if t not in ("Extract", "Load"):
            out.append((config_id, pos, name, "unknown_type"))
            continue
        extract = t == "Extract"
        required = ["name"] + (["input", "outputView"] if extract else ["inputView", "output"])
        allowed = EXTRACT_KEYS if extract else LOAD_KEYS
        errs = [f"missing:{k}" for k in required if k not in st]
        errs += [f"unknown_key:{k}" for k in st if k not in allowed]
        checks = {
            "numPartitions": lambda v: _is_int(v) and v >= 1,
            "partitionBy": _text_list,
            "environments": _text_list,
            "params": _text_obj,
        }
        if extract:
            checks["persist"] = lambda v: isinstance(v, bool)
        else:
            checks["saveMode"] = lambda v: v in ("Append", "ErrorIfExists", "Ignore", "Overwrite")
            checks["outputMode"] = lambda v: v in ("Append", "Complete", "Update")
        errs += [f"invalid:{k}" for k, ok in checks.items() if k in st and not ok(st[k])]
        out += [(config_id, pos, name, e) for e in errs]
    return out


def valid_stage_lists(configs):
    """(config_id, environment, stages) of configs without any error."""
    for cid, env, text in configs:
        if not config_errors(cid, text):
            yield cid, env, json.loads(text)["stages"]


def stage_plan(configs):
    out = []
    for cid, env, stages in valid_stage_lists(configs):
        if env is None:
            continue
        order = 0
        for pos, st in enumerate(stages):
            if env in (st.get("environments") or []):
                order += 1
                out.append((cid, pos, order, st["type"], st.get("name", "unnamed stage")))
    return out


def stage_details(configs):
    out = []
    for cid, _env, stages in valid_stage_lists(configs):
        for pos, st in enumerate(stages):
            ex = st["type"] == "Extract"
            params = {k: ("***" if SECRET.search(k) else v) for k, v in (st.get("params") or {}).items()}
            out.append((
                cid, pos, st["type"],
                st.get("input") if ex else st.get("inputView"),
                st.get("outputView") if ex else st.get("output"),
                st.get("persist", False) if ex else None,
                None if ex else st.get("saveMode", "Overwrite").lower(),
                None if ex else st.get("outputMode", "Append").lower(),
                list(st.get("partitionBy") or []),
                st.get("numPartitions"),
                params,
            ))
    return out


def view_lineage(configs):
    out = []
    for cid, _env, stages in valid_stage_lists(configs):
        for pos, st in enumerate(stages):
            if st["type"] != "Load":
                continue
            producers = [p for p, s in enumerate(stages[:pos]) if s["type"] == "Extract" and s.get("outputView") == st["inputView"]]
            out.append((cid, pos, st["inputView"], producers[-1] if producers else None))
    return out


def parse_body(body):
    """The parsed body when it is one JSON object, else None."""
    if body is None:
        return None
    try:
        doc = json.loads(body.strip(" \t\n\r"))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def ok_hits(body):
    doc = parse_body(body)
    if doc is None or not isinstance(doc.get("hits"), dict) or not isinstance(doc["hits"].get("hits"), list):
        return None
    return doc["hits"]["hits"]


def flatten_hits(responses):
    out = []
    for rid, body in responses:
        for pos, hit in enumerate(ok_hits(body) or []):
            src = hit.get("_source") if isinstance(hit.get("_source"), dict) else {}
            score = hit.get("_score")
            out.append((rid, pos, hit.get("_index"), hit.get("_id"), None if score is None else float(score),
                        src.get("qty"), src.get("flag"), src.get("note"), src.get("ts")))
    return out


def response_summary(responses):
    out = []
    for rid, body in responses:
        doc = parse_body(body)
        hits = ok_hits(body)
        if body is None:
            outcome = "empty"
        elif doc is None:
            outcome = "unparseable"
        elif "error" in doc:
            outcome = "error"
        elif hits is not None:
            outcome = "ok"
        else:
            outcome = "other"
        total = (doc or {}).get("hits", {}).get("total") if isinstance((doc or {}).get("hits"), dict) else None
        if isinstance(total, bool):
            total = None
        if isinstance(total, (int, float)):
            total_hits, exact = int(total), True
        elif isinstance(total, dict):
            total_hits = total.get("value")
            exact = {"gte": False, "eq": True}.get(total.get("relation"))
        else:
            total_hits, exact = None, None
        timed_out = doc.get("timed_out") if doc is not None else None
        out.append((rid, outcome, None if hits is None else len(hits), total_hits, exact, timed_out))
    return out


def as_stored_row(r):
    """A records row (dict) as the index stores it: epoch-millisecond times, no _index or spare."""
    import datetime as dt

    def ms(t):
        if t is None:
            return None
        if t.tzinfo is None:  # collected timestamps are naive; the tests run in UTC
            t = t.replace(tzinfo=dt.timezone.utc)
        delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
        return micros // 1000

    out = {k: v for k, v in r.items() if k not in ("_index", "spare")}
    out["day"] = None if r["day"] is None else (r["day"] - dt.date(1970, 1, 1)).days * 86_400_000
    out["ts"] = ms(r["ts"])
    out["history"] = None if r["history"] is None else [ms(x) for x in r["history"]]
    return out


def row_key(row: dict):
    """A hashable, order-independent key of a row; NaN equals NaN."""
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return ("NaN",)
        if isinstance(v, dict):
            return tuple(sorted((k, norm(x)) for k, x in v.items()))
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v
    return tuple(sorted((k, norm(v)) for k, v in row.items()))


def multiset_diff(expected_rows, actual_rows):
    """Counters of row keys on each side, and the id of each key."""
    ce, ca, ids = Counter(), Counter(), {}
    for r in expected_rows:
        k = row_key(r)
        ce[k] += 1
        ids[k] = r["record_id"]
    for r in actual_rows:
        k = row_key(r)
        ca[k] += 1
        ids[k] = r["record_id"]
    return ce, ca, ids


def keyed_status(ce, ca, ids):
    per = defaultdict(lambda: [0, 0, False, False])
    for k in set(ce) | set(ca):
        e, a = ce.get(k, 0), ca.get(k, 0)
        p = per[ids[k]]
        p[0] += e
        p[1] += a
        p[2] |= (e == 0) or (a == 0)
        p[3] |= e != a
    out = {}
    for rid, (ns, nc, unmatched, uneven) in per.items():
        status = ("missing" if nc == 0 else "extra" if ns == 0 else "changed" if unmatched
                  else "count_differs" if uneven else None)
        out[rid] = (status, ns, nc)
    return out


def sha512_hex(text: str) -> str:
    return hashlib.sha512(text.encode("utf-8")).hexdigest()
