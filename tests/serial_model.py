"""Brute-force serial replay in plain Python, used as a test oracle.

It applies events one at a time to a dictionary, exactly as a single
database session would, so the Spark replay can be checked against it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence


def parse(image):
    if image is None:
        return None
    try:
        v = json.loads(image)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return str(v)


def serial_replay(
    base: dict,
    events: Iterable[dict],
    key: Sequence[str],
    *,
    upsert: bool = False,
):
    """Apply ``events`` (dicts with op, before, after; already in order) to
    ``base`` (key tuple -> row dict). Returns (rows, outcomes)."""
    rows = dict(base)
    outcomes = []
    for ev in events:
        op = ev["op"]
        b = parse(ev.get("before"))
        a = parse(ev.get("after"))
        if op == "insert" and a is None or op == "delete" and b is None:
            continue
        if op == "update" and (a is None or b is None):
            continue
        bk = tuple(text(b.get(k)) for k in key) if b is not None else None
        ak = tuple(text(a.get(k)) for k in key) if a is not None else None
        if (bk and None in bk and op != "insert") or (ak and None in ak and op != "delete"):
            continue
        if upsert:
            if op == "insert":
                rows[ak] = a
            elif op == "delete":
                rows.pop(bk, None)
            else:
                rows.pop(bk, None)
                rows[ak] = a
            outcomes.append((ev, "applied"))
            continue
        if op == "insert":
            if ak in rows:
                outcomes.append((ev, "conflict"))
            else:
                rows[ak] = a
                outcomes.append((ev, "applied"))
        elif op == "delete":
            if bk in rows:
                del rows[bk]
                outcomes.append((ev, "applied"))
            else:
                outcomes.append((ev, "no_match"))
        else:
            if bk not in rows:
                outcomes.append((ev, "no_match"))
            elif ak != bk and ak in rows:
                outcomes.append((ev, "conflict"))
            else:
                del rows[bk]
                rows[ak] = a
                outcomes.append((ev, "applied"))
    return rows, outcomes


def serial_history(base: dict, events, key):
    """Versions and key-move chains of a serial replay.

    ``events`` are dicts with op, before, after and ``c`` (coordinate tuple),
    in order. Returns (versions, chains, live) where a version is
    (key, from_c, to_c, row) and a chain is [first_key, final_key, moves].
    """
    rows = dict(base)
    open_v = {k: (None, r) for k, r in base.items()}
    versions = []
    chain_at = {}
    chains = []

    def close(k, c):
        f, r = open_v.pop(k)
        versions.append((k, f, c, r))

    for ev in events:
        op, c = ev["op"], ev["c"]
        b = parse(ev.get("before"))
        a = parse(ev.get("after"))
        if (op in ("insert", "update") and a is None) or (op in ("update", "delete") and b is None):
            continue
        bk = tuple(text(b.get(k)) for k in key) if b is not None else None
        ak = tuple(text(a.get(k)) for k in key) if a is not None else None
        if (bk and None in bk and op != "insert") or (ak and None in ak and op != "delete"):
            continue
        if op == "insert":
            if ak not in rows:
                rows[ak] = a
                open_v[ak] = (c, a)
        elif op == "delete":
            if bk in rows:
                del rows[bk]
                close(bk, c)
        else:
            if bk not in rows or (ak != bk and ak in rows):
                continue
            del rows[bk]
            close(bk, c)
            rows[ak] = a
            open_v[ak] = (c, a)
            if ak != bk:
                ch = chain_at.pop(bk, None)
                if ch is None:
                    ch = [bk, ak, 0]
                    chains.append(ch)
                ch[1] = ak
                ch[2] += 1
                chain_at[ak] = ch
    for k in list(open_v):
        f, r = open_v.pop(k)
        versions.append((k, f, None, r))
    return versions, chains, rows
