"""Plain-Python statements of what some jobs return, for testing them on small tables.

Nothing here shares code with the library: each function follows the job's
definition line by line over rows read with pyarrow.
"""
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

# The log pattern with Java's meaning of "." (no line terminators) and ASCII classes.
_DOT = "[^\n\r\u0085\u2028\u2029]"
LOG = re.compile(
    r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[DOT+?\]) "(DOT*?)" (\d{3}) (\S+) "(DOT*?)" "(DOT*?)"'.replace("DOT", _DOT),
    re.ASCII,
)
NUM = r" *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *"


def table(folder, name, columns=None):
    return pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()


def epoch_s(ts):
    return math.floor(ts.timestamp())


def strict_url(line):
    m = LOG.fullmatch(line)
    if not m:
        return "[error]"
    pieces = m.group(5).split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if m.group(5) == "":
        pieces = [""]
    return pieces[1] if len(pieces) == 3 else "[error]"


def sliding_top(rows, size=300, slide=1, k=10):
    """rows: (epoch second, key). Returns {(window_end_s, rank): (key, count)}."""
    per_window = defaultdict(Counter)
    for s, key in rows:
        for e in range(s // slide + 1, (s + size) // slide + 1):
            per_window[e * slide][key] += 1
    out = {}
    for end, counter in per_window.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
        for i, (key, n) in enumerate(ranked, start=1):
            out[(end, i)] = (key, n)
    return out


def parse_number(text):
    if not re.fullmatch(NUM, text):
        return None
    v = float(text)
    return v if math.isfinite(v) else None


def parse_vector(text):
    if text is None:
        return None
    m = re.fullmatch(r"\[(.*)\]", text)
    if m:
        vals = [parse_number(p) for p in m.group(1).split(",")]
        return None if any(v is None for v in vals) else vals
    m = re.fullmatch(r"\(([^,]*),\[([^\]]*)\],\[([^\]]*)\]\)", text)
    if not m:
        return None
    size = parse_number(m.group(1))
    idx = [parse_number(p) for p in m.group(2).split(",")] if m.group(2) else []
    vals = [parse_number(p) for p in m.group(3).split(",")] if m.group(3) else []
    if size is None or size != int(size) or size < 1 or any(v is None for v in idx + vals):
        return None
    if any(i != int(i) or i < 0 or i >= size for i in idx) or len(set(idx)) != len(idx) or len(idx) != len(vals):
        return None
    dense = [0.0] * int(size)
    for i, v in zip(idx, vals):
        dense[int(i)] = v
    return dense


def parse_labeled(text):
    if text is None:
        return None
    if text.startswith("("):
        m = re.fullmatch(rf"\(({NUM}),(.*)\)", text)
        if not m:
            return None
        label, feats = parse_number(m.group(1)), parse_vector(m.group(2))
        return None if label is None or feats is None else (label, feats)
    if "," not in text:
        return None
    head, rest = text.split(",", 1)
    if "," in rest:
        return None
    label = parse_number(head)
    feats = [parse_number(p) for p in rest.strip(" ").split(" ")]
    if label is None or any(f is None for f in feats):
        return None
    return label, feats


def kmeans(train, seeds, probes):
    """train: [(batch, point)], seeds: [(id, centre, weight)], probes: set of batches.

    Returns (history {batch: [(id, centre, weight)]}, model at each probe batch).
    """
    ids = [s[0] for s in sorted(seeds)]
    centres = np.array([s[1] for s in sorted(seeds)], dtype=float)
    weights = np.array([s[2] for s in sorted(seeds)], dtype=float)
    by_batch = defaultdict(list)
    for b, p in train:
        by_batch[b].append(p)
    history, at_probe = {}, {}

    def snapshot():
        return [(i, c.tolist(), float(w)) for i, c, w in zip(ids, centres, weights)]

    if not by_batch:
        return history, {b: snapshot() for b in probes}
    first, last = min(by_batch), max(by_batch)
    for b in sorted(x for x in probes if x < first):
        at_probe[b] = snapshot()
    for b in range(first, last + 1):
        pts = by_batch.get(b, [])
        if pts:
            arr = np.array(pts, dtype=float)
            d = ((arr[:, None, :] - centres[None]) ** 2).sum(axis=2)
            near = d.argmin(axis=1)
            for j in sorted(set(near.tolist())):
                members = arr[near == j]
                n, m = weights[j], len(members)
                centres[j] = (n * centres[j] + members.sum(axis=0)) / (n + m)
                weights[j] = n + m
        lo, hi = int(np.argmin(weights)), int(np.argmax(weights))
        if weights[lo] < 1e-8 * weights[hi]:
            mean = (weights[lo] + weights[hi]) / 2
            x = centres[hi].copy()
            p = 1e-14 * np.maximum(np.abs(x), 1.0)
            centres[hi], centres[lo] = x + p, x - p
            weights[lo] = weights[hi] = mean
        if pts:
            history[b] = snapshot()
        if b in probes:
            at_probe[b] = snapshot()
    for b in sorted(x for x in probes if x > last):
        at_probe[b] = snapshot()
    return history, at_probe


def regression(train, probes):
    """train: [(batch, x, y)].  Returns (history {batch: (w, c, n)}, model at each probe batch)."""
    by_batch = defaultdict(list)
    for b, x, y in train:
        by_batch[b].append((x, y))
    w, c = 0.0, 0.0
    history, at_probe = {}, {}
    events = sorted(set(by_batch) | set(probes))
    for b in events:
        if b in by_batch:
            pts = by_batch[b]
            c = 1.0
            for t in range(1, 51):
                gw = sum((w * x + c - y) * x for x, y in pts) / len(pts)
                gc = sum((w * x + c - y) for x, y in pts) / len(pts)
                step = 0.1 / math.sqrt(t)
                nw, nc = w - step * gw, c - step * gc
                moved = math.hypot(nw - w, nc - c)
                w, c = nw, nc
                if t > 1 and moved < 0.001 * max(math.hypot(w, c), 1.0):
                    break
            history[b] = (w, c, len(pts))
        if b in probes:
            at_probe[b] = (w, c)
    return history, at_probe
