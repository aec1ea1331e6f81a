"""The change feed against a sequential replay of every change in order."""

import json

import pyarrow.parquet as pq

from crashlens.operators import changes as ch
from oracle import data_dir


def _set_path(doc, path, value):
    for k in path[:-1]:
        if doc.get(k) is None:
            doc[k] = {}
        if not isinstance(doc[k], dict):
            return
        doc = doc[k]
    doc[path[-1]] = value


def _get_path(doc, path):
    for k in path:
        if not isinstance(doc, dict) or k not in doc:
            return None
        doc = doc[k]
    return doc


def replay(docs, changes):
    """Apply changes one by one in change-id order."""
    state = {}
    for d in sorted(docs, key=lambda d: (d["loaded_at"], d["doc_id"])):
        try:
            body = json.loads(d["body"])
        except ValueError:
            continue
        rid = body.get("report_id") if isinstance(body, dict) else None
        if isinstance(rid, str):
            state[rid] = body
    for c in sorted(changes, key=lambda c: c["change_id"]):
        rid, op, body = c["report_id"], c["op"], json.loads(c["body"])
        present = rid in state
        if op in ("insert", "set_on_insert"):
            if not present:
                state[rid] = {"report_id": rid, **body}
        elif op == "replace":
            if present:
                state[rid] = {"report_id": rid, **body}
        elif op == "delete":
            state.pop(rid, None)
        elif present:
            doc = state[rid]
            for key, value in body.items():
                path = key.split(".")
                cur = _get_path(doc, path)
                if op == "set":
                    _set_path(doc, path, value)
                elif op == "inc":
                    if cur is None:
                        _set_path(doc, path, value)
                    elif isinstance(cur, (int, float)) and not isinstance(cur, bool):
                        _set_path(doc, path, cur + value)
                elif op == "push":
                    if cur is None:
                        _set_path(doc, path, [value])
                    elif isinstance(cur, list):
                        _set_path(doc, path, cur + [value])
    return state


def _run(spark, docs, changes, chunk=100_000):
    d = spark.createDataFrame(docs, "doc_id string, loaded_at timestamp, body string")
    c = spark.createDataFrame(changes, "change_id long, op string, report_id string, body string")
    out = ch.apply_changes(d, c, chunk=chunk).collect()
    return {r["report_id"]: json.loads(r["body"]) for r in out}


def test_landed_feed_matches_sequential_replay(spark):
    base = data_dir()
    docs = pq.read_table(f"{base}/report_docs.parquet").to_pylist()
    changes = pq.read_table(f"{base}/report_changes.parquet").to_pylist()
    got = _run(spark, [(d["doc_id"], d["loaded_at"], d["body"]) for d in docs],
               [(c["change_id"], c["op"], c["report_id"], c["body"]) for c in changes])
    assert got == replay(docs, changes)


def test_odd_feed_with_tiny_chunks(spark):
    from datetime import datetime

    t = datetime(2023, 1, 1)
    # Made-up documents and changes exercising every operation.
    docs = [
        ("d1", t, '{"report_id": "R1", "severity": 2, "road": {"city": "A", "features": ["stop"]}}'),
        ("d2", t, '{"report_id": "R2", "severity": 3}'),
        ("d3", datetime(2023, 1, 2), '{"report_id": "R2", "severity": 4}'),
        ("d4", t, "not json"),
    ]
    changes = [
        (1, "set", "R1", '{"road.city": "B", "notes": "x"}'),
        (2, "inc", "R1", '{"severity": 1, "vehicles_involved": 2}'),
        (3, "push", "R1", '{"road.features": "junction"}'),
        (4, "set", "R1", '{"road": {"city": "C"}}'),
        (5, "push", "R1", '{"road.features": "crossing"}'),
        (6, "inc", "R1", '{"severity": 2}'),
        (7, "delete", "R2", "{}"),
        (8, "set", "R2", '{"severity": 1}'),
        (9, "set_on_insert", "R2", '{"severity": 1, "created_by": "upsert"}'),
        (10, "insert", "R2", '{"severity": 2}'),
        (11, "inc", "R2", '{"severity": 5}'),
        (12, "replace", "R3", '{"severity": 2}'),
        (13, "insert", "R3", '{"report_id": "R3", "severity": 2}'),
        (14, "replace", "R3", '{"vehicles_involved": 1}'),
        (15, "push", "R3", '{"road.features": "station"}'),
        (16, "set", "R4", '{"severity": 1}'),
        (17, "delete", "R1", "{}"),
        (18, "insert", "R1", '{"severity": 1}'),
        (19, "set", "R1", '{"road.city": "D"}'),
    ]
    plain_docs = [{"doc_id": a, "loaded_at": b, "body": c} for a, b, c in docs]
    plain_changes = [{"change_id": a, "op": b, "report_id": c, "body": d} for a, b, c, d in changes]
    want = replay(plain_docs, plain_changes)
    assert _run(spark, docs, changes, chunk=3) == want
    assert _run(spark, docs, changes) == want


def test_deleted_reports_are_loaded_or_inserted_ones_that_are_gone(spark):
    # Made-up feed: R1 is deleted, R2 comes back, R3 is inserted and deleted, R4 never existed.
    docs = spark.createDataFrame([("d1", 1, '{"report_id": "R1"}'), ("d2", 1, '{"report_id": "R2"}')],
                                 "doc_id string, loaded_at int, body string")
    feed = [(1, "delete", "R1"), (2, "delete", "R2"), (3, "insert", "R2"), (4, "insert", "R3"), (5, "delete", "R3"),
            (6, "delete", "R4")]
    changes = spark.createDataFrame([(*c, "{}") for c in feed], "change_id int, op string, report_id string, body string")
    final = ch.apply_changes(docs, changes)
    assert [r["report_id"] for r in final.collect()] == ["R2"]
    assert ch.deleted_reports(docs, changes, final).first()["deleted"] == 2
