"""Plain-Python models used as brute-force references on small graphs."""

from __future__ import annotations

import hashlib
from itertools import combinations


def ranks_for(ids, seed: int) -> dict[int, int]:
    order = sorted(ids, key=lambda v: (hashlib.md5(f"{seed}:{v}".encode()).hexdigest(), v))
    return {v: i + 1 for i, v in enumerate(order)}


def synchronous_pivot(pairs, rank: dict[int, int]) -> tuple[dict[int, int], dict[int, int], set[int]]:
    """Round-by-round PIVOT: returns (cluster by vertex, round by vertex, pivots)."""
    adj: dict[int, set[int]] = {v: set() for v in rank}
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    live = set(rank)
    cluster, rounds, pivots = {}, {}, set()
    k = 0
    while live:
        k += 1
        piv = {v for v in live if all(rank[v] < rank[u] for u in adj[v] if u in live)}
        for v in piv:
            cluster[v], rounds[v] = rank[v], k
            pivots.add(v)
        for v in live - piv:
            near = [rank[u] for u in adj[v] if u in piv]
            if near:
                cluster[v], rounds[v] = min(near), k
        live = {v for v in live if v not in cluster}
    return cluster, rounds, pivots


def greedy_mis(pairs, rank: dict[int, int]) -> set[int]:
    adj: dict[int, set[int]] = {v: set() for v in rank}
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    kept: set[int] = set()
    for v in sorted(rank, key=rank.get):
        if not adj[v] & kept:
            kept.add(v)
    return kept


def brute_force_disagreements(pairs, cluster: dict[int, int]) -> int:
    """Count over all vertex pairs of a simple graph: cut edges plus missing inside pairs."""
    edges = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    total = 0
    for u, v in combinations(sorted(cluster), 2):
        same = cluster[u] == cluster[v]
        linked = (u, v) in edges
        total += int(same != linked)
    return total


def edge_rows_between(pairs) -> dict[int, dict[int, int]]:
    """For every vertex, its neighbours and the non-loop rows to each."""
    rows: dict[int, dict[int, int]] = {v: {} for p in pairs for v in p}
    for a, b in pairs:
        if a != b:
            rows[a][b] = rows[a].get(b, 0) + 1
            rows[b][a] = rows[b].get(a, 0) + 1
    return rows


def score_rows(pairs, cluster: dict[int, int]) -> int:
    """Vertex pairs inside clusters, plus edge rows, minus twice the edge rows inside clusters."""
    sizes: dict[int, int] = {}
    for c in cluster.values():
        sizes[c] = sizes.get(c, 0) + 1
    inside = sum(cluster[a] == cluster[b] for a, b in pairs)
    return sum(n * (n - 1) // 2 for n in sizes.values()) + len(pairs) - 2 * inside


def lowest_names(cluster: dict[int, int]) -> dict[int, int]:
    low: dict[int, int] = {}
    for v, c in cluster.items():
        low[c] = min(v, low.get(c, v))
    return {v: low[c] for v, c in cluster.items()}


def refine(pairs, cluster: dict[int, int]) -> tuple[dict[int, int], list[int]]:
    """Sweeps of simultaneous best moves; every vertex tries every cluster."""
    rows, cluster = edge_rows_between(pairs), lowest_names(cluster)
    scores = [score_rows(pairs, cluster)]
    while True:
        members: dict[int, set[int]] = {}
        for v, c in cluster.items():
            members.setdefault(c, set()).add(v)
        moved = {}
        for v, own in cluster.items():
            options = [(0, 1, -1)]
            for c, group in members.items():
                cost = len(group - {v}) - 2 * sum(rows[v].get(u, 0) for u in group)
                options.append((cost, 0 if c == own else 2, c))
            _, kind, c = min(options)
            moved[v] = ("alone", v) if kind == 1 else c
        moved = lowest_names(moved)
        score = score_rows(pairs, moved)
        if score >= scores[-1]:
            return cluster, scores
        cluster = moved
        scores.append(score)


def merge(pairs, cluster: dict[int, int]) -> tuple[dict[int, int], list[int]]:
    """Merges of clusters that are each other's best partner, all pairs tried."""
    cluster, scores = dict(cluster), [score_rows(pairs, cluster)]
    while True:
        names = sorted(set(cluster.values()))
        size = {c: sum(x == c for x in cluster.values()) for c in names}
        pick = {}
        for c in names:
            gains = [(2 * sum({cluster[a], cluster[b]} == {c, d} for a, b in pairs) - size[c] * size[d], -d) for d in names if d != c]
            if gains and max(gains)[0] > 0:
                pick[c] = -max(gains)[1]
        merged = {max(c, d): min(c, d) for c, d in pick.items() if pick.get(d) == c}
        if not merged:
            return cluster, scores
        cluster = {v: merged.get(c, c) for v, c in cluster.items()}
        scores.append(score_rows(pairs, cluster))


def greedy_completion(pairs, own) -> set[tuple[int, int]]:
    """What one pass over the pairs, by MD5 of ``a,b``, adds to a matching."""
    used, added = {v for p in own for v in p}, set()
    distinct = {(min(p), max(p)) for p in pairs if p[0] != p[1]}
    for a, b in sorted(distinct, key=lambda p: (hashlib.md5(f"{p[0]},{p[1]}".encode()).hexdigest(), p)):
        if a not in used and b not in used:
            used |= {a, b}
            added.add((a, b))
    return added
