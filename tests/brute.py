"""Plain-Python restatements of a few jobs, for small inputs in tests."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def lines(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def as_object(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def item_keys(folder):
    out = Counter()
    for row in lines(folder, "receipt_docs"):
        doc = as_object(row["body"])
        items = doc.get("rewardsReceiptItemList") if doc else None
        if isinstance(items, list):
            for it in items:
                if isinstance(it, dict):
                    for k, v in it.items():
                        out[(k, json_type(v))] += 1
    return out


def raw_paths(folder, table):
    out = Counter()

    def walk(obj, prefix):
        for k, v in obj.items():
            path = f"{prefix}.{k}" if prefix else k
            out[(path, json_type(v))] += 1
            if isinstance(v, dict):
                walk(v, path)

    for row in lines(folder, table):
        doc = as_object(row["body"])
        if doc is not None:
            walk(doc, "")
    return out


def versions(folder):
    """(id, modifyDate, status, file order, src_file, line_no) of receipt lines with a text id."""
    out = []
    for row in lines(folder, "receipt_docs"):
        doc = as_object(row["body"])
        if not doc or not isinstance(doc.get("_id"), dict) or not isinstance(doc["_id"].get("$oid"), str):
            continue
        md = doc.get("modifyDate")
        md = md.get("$date") if isinstance(md, dict) else None
        status = doc.get("rewardsReceiptStatus")
        out.append((doc["_id"]["$oid"], md, status, (row["landed_at"], row["src_file"]), row["src_file"], row["line_no"]))
    return out


def late_lines(folder):
    vs = [v for v in versions(folder) if v[1] is not None]
    by_id = defaultdict(list)
    for v in vs:
        by_id[v[0]].append(v)
    out = set()
    for rid, rows in by_id.items():
        for v in rows:
            earlier = [w[1] for w in rows if w[3] < v[3]]
            if earlier and v[1] < max(earlier):
                out.add((rid, v[4], v[5], v[1], max(earlier)))
    return out


def transitions(folder):
    by_id = defaultdict(set)
    for v in versions(folder):
        if v[1] is not None:
            by_id[v[0]].add((v[1], v[2]))
    occurrences, ids = Counter(), defaultdict(set)
    for rid, pairs in by_id.items():
        ordered = sorted(pairs, key=lambda p: (p[0], "" if p[1] is None else "\x01" + p[1]))
        for (_, a), (_, b) in zip(ordered, ordered[1:]):
            if a != b:
                occurrences[(a, b)] += 1
                ids[(a, b)].add(rid)
    return {k: (len(ids[k]), n) for k, n in occurrences.items()}


def duplicates(folder, table):
    groups = defaultdict(list)
    for row in lines(folder, table):
        if row["body"].strip():
            groups[row["body"]].append(row)
    return {body: (len(rows), len({r["src_file"] for r in rows})) for body, rows in groups.items() if len(rows) > 1}


def components(edges_by_key, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in edges_by_key.values():
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}
