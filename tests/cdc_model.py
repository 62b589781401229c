"""A sequential, single-machine model of change replication, used as the test oracle."""

from __future__ import annotations

import hashlib
import json
import re

FLAG = "EXTEND_DEL_FLAG"
KEYS = {"ogg.crm.customer": ["CUST_ID"], "ogg.crm.policy": ["POLICY_NO", "ITEM_NO"]}
_BLANK = re.compile(r"[ \t\n\x0b\x0c\r\x1c-\x1f  -  -    　]*")


def stored(v):
    return "\\N" if v is None or _BLANK.fullmatch(v) else v


def salted(k):
    return hashlib.md5(k.encode("utf-8")).hexdigest()[:8] + "_" + k


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if v is True:
        return "true"
    if v is False:
        return "false"
    return json.dumps(v, separators=(",", ":"))


def decode(rec):
    """(op, pos, image, key_text, reason) of one raw record dict."""
    if rec["value"] is None:
        return None, None, None, None, "tombstone"
    text = bytes(rec["value"]).decode("utf-8", "replace")
    dup = []

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            dup.append(True)
        return dict(pairs)

    try:
        env = json.loads(text, object_pairs_hook=hook, parse_float=str, parse_int=str)
    except ValueError:
        return None, None, None, None, "malformed"
    if not isinstance(env, dict) or dup:
        return None, None, None, None, "malformed"
    for side in ("before", "after"):
        if env.get(side) is not None and not isinstance(env.get(side), dict):
            return None, None, None, None, "malformed"
    op = env.get("op_type")
    if op not in ("I", "U", "D"):
        return None, None, None, None, "unknown_op"
    image = env.get("before") if op == "D" else env.get("after")
    image = None if image is None else {k: _text(v) for k, v in image.items()}
    fields = KEYS.get(rec["topic"], [])
    parts = [None if image is None else image.get(f) for f in fields]
    if not fields or any(p is None for p in parts):
        return None, None, None, None, "missing_key"
    return op, _text(env.get("pos")), image, "_".join(parts), None


def distinct(records):
    seen = {}
    for r in records:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def accepted(records, topic):
    out = []
    for r in distinct(records):
        if r["topic"] != topic:
            continue
        op, pos, image, key, reason = decode(r)
        if reason is None:
            out.append((op, pos, image, key))
    return out


def cell_writes(changes):
    writes = []
    for op, pos, image, key in changes:
        rk = salted(key)
        if op == "D":
            cells = {FLAG: "1"}
        else:
            cells = {FLAG: "0"} if op == "I" else {}
            cells.update({k: stored(v) for k, v in image.items()})
        writes += [(rk, q, v, pos) for q, v in cells.items()]
    return writes


def wide_rows(changes):
    state = {}
    for rk, q, v, pos in sorted(cell_writes(changes), key=lambda w: w[3]):
        state[(rk, q)] = (v, pos)
    return {(rk, "info", q, v, pos) for (rk, q), (v, pos) in state.items()}


def documents(changes, fields):
    docs, orphans = {}, set()
    for op, pos, image, key in sorted(changes, key=lambda c: c[1]):
        rid = salted(key)
        if op == "I":
            docs[rid] = dict({FLAG: "0"}, **{f: stored(image.get(f)) for f in fields}, seq=pos)
        elif rid not in docs:
            orphans.add((rid, pos, op))
        elif op == "D":
            docs[rid].update({FLAG: "1", "seq": pos})
        else:
            docs[rid].update({f: stored(image[f]) for f in fields if f in image})
            docs[rid]["seq"] = pos
    rows = {(rid, d[FLAG], *[d[f] for f in fields], d["seq"]) for rid, d in docs.items()}
    return rows, orphans
