"""Plain-Python statements of the planning definitions, for small inputs."""

from __future__ import annotations


def prefix_counts(keys, depth=64, weights=None):
    counts = {}
    for i, k in enumerate(keys):
        if k is None:
            continue
        k = k[:depth]
        w = 1 if weights is None else weights[i]
        for n in range(len(k) + 1):
            counts[k[:n]] = counts.get(k[:n], 0) + w
    return counts


def leaves(keys, target, depth=64, weights=None):
    """Leaf -> (rows, weight) for a budget."""
    pc = prefix_counts(keys, depth, weights)
    out = {}
    for i, k in enumerate(keys):
        if k is None:
            continue
        k = k[:depth]
        w = 1 if weights is None else weights[i]
        leaf = next((k[:n] for n in range(len(k) + 1) if pc[k[:n]] <= target), k)
        r, ww = out.get(leaf, (0, 0))
        out[leaf] = (r + 1, ww + w)
    return out


def pack(pieces, target):
    """Greedy packing of (lo, rows, weight) pieces in order."""
    groups = []
    for lo, r, w in pieces:
        if groups and (groups[-1][2] + w <= target or w == 0 or groups[-1][2] == 0):
            g = groups[-1]
            groups[-1] = (g[0], g[1] + r, g[2] + w)
        else:
            groups.append((lo, r, w))
    return groups


def balanced(keys, target=None, tasks=20, depth=64, weights=None):
    """Range table rows (range_id, lo, hi, n_rows) of the balanced plan."""
    live = [k for k in keys if k is not None]
    total = len(live) if weights is None else sum(w for k, w in zip(keys, weights) if k is not None)
    t = target if target is not None else max(1, total // tasks)
    lv = leaves(keys, t, depth, weights)
    groups = pack([(lo, r, w) for lo, (r, w) in sorted(lv.items())], t)
    los = [""] + [g[0] for g in groups[1:]]
    return [(i, los[i], los[i + 1] if i + 1 < len(los) else None, g[1]) for i, g in enumerate(groups)]


def in_range(k, lo, hi):
    return k is not None and k >= lo and (hi is None or k < hi)
