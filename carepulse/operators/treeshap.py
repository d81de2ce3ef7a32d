"""Exact path-dependent Tree SHAP for a boosted-tree ensemble, batched over rows.

For one leaf with value v, let P be the distinct features on its root path.
For feature j in P, z_j is the product of the cover fractions of the path's
splits on j (how much of the training weight follows the path when j is
unknown) and o_j is 1 when the row satisfies every split on j.  The leaf's
value given a known subset S is v * prod_{S} o_j * prod_{P\\S} z_j, so its
Shapley value for i in P is

    v * (o_i - z_i) * sum_m  m! (k-1-m)! / k!  * c_m,

where c_m is the t^m coefficient of prod_{j in P, j != i} (z_j + o_j t) and
k = |P| (Lundberg, Erion and Lee, 2018).  Summed over leaves and trees this is
exactly Tree SHAP; base value is the cover-weighted mean leaf value.  The
polynomial products are evaluated at once for all patterns of o that a batch of rows can have.
"""

from __future__ import annotations

from math import factorial

import numpy as np


def build_ensemble(nodes) -> list[dict]:
    """Trees from rows of (treeID, tree_weight, id, prediction, impurityStats, leftChild,
    rightChild, split) -- the layout of a saved Spark tree ensemble."""
    trees: dict[int, dict] = {}
    for r in nodes:
        t = trees.setdefault(int(r["treeID"]), {"weight": float(r["tree_weight"]), "nodes": {}})
        split = r["split"]
        t["nodes"][int(r["id"])] = {
            "value": float(r["prediction"]),
            "cover": float(r["impurityStats"][0]) if r["impurityStats"] else 0.0,
            "left": int(r["leftChild"]), "right": int(r["rightChild"]),
            "feature": int(split["featureIndex"]) if split is not None else -1,
            "threshold": float(split["leftCategoriesOrThreshold"][0])
            if split is not None and split["leftCategoriesOrThreshold"] else 0.0,
        }
    out = []
    for tid in sorted(trees):
        t = trees[tid]
        out.append({"weight": t["weight"], "leaves": _leaves(t["nodes"])})
    return out


def _leaves(nodes: dict) -> list[dict]:
    """Each leaf with its value, and per distinct path feature: z and the split conditions."""
    leaves = []

    def walk(nid: int, conds: list[tuple[int, float, bool, float]]):
        n = nodes[nid]
        if n["left"] < 0:
            feats: dict[int, dict] = {}
            for f, thr, go_left, frac in conds:
                e = feats.setdefault(f, {"z": 1.0, "conds": []})
                e["z"] *= frac
                e["conds"].append((thr, go_left))
            leaves.append({"value": n["value"], "feats": feats,
                           "weight": float(np.prod([c[3] for c in conds])) if conds else 1.0})
            return
        parent = n["cover"] if n["cover"] > 0 else 1.0
        for child, go_left in ((n["left"], True), (n["right"], False)):
            frac = nodes[child]["cover"] / parent
            walk(child, conds + [(n["feature"], n["threshold"], go_left, frac)])

    walk(0, [])
    return leaves


def expected_value(ensemble: list[dict]) -> float:
    return float(sum(t["weight"] * sum(l["value"] * l["weight"] for l in t["leaves"]) for t in ensemble))


def _path_values(o: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Shapley values (rows x path features) of a leaf with value 1, for rows ``o`` of fulfilled path features."""
    n, k = o.shape
    w = np.array([factorial(m) * factorial(k - 1 - m) / factorial(k) for m in range(k)])
    out = np.empty((n, k))
    for i in range(k):
        # coefficients of prod_{j != i} (z_j + o_j t), degree up to k-1
        poly = np.zeros((n, k))
        poly[:, 0] = 1.0
        for j in range(k):
            if j == i:
                continue
            shifted = np.zeros_like(poly)
            shifted[:, 1:] = poly[:, :-1] * o[:, [j]]
            poly = poly * z[j] + shifted
        out[:, i] = (o[:, i] - z[i]) * (poly @ w)
    return out


def shap_batch(x: np.ndarray, ensemble: list[dict]) -> np.ndarray:
    """Shapley values (rows x features) of the ensemble's raw margin for a batch of rows.

    Rows that fulfil the same path features of a leaf have the same values there, so these are worked out once for each such pattern.
    """
    n, p = x.shape
    columns, phi = np.ascontiguousarray(x.T), np.zeros((p, n))
    for tree in ensemble:
        for leaf in tree["leaves"]:
            feats = list(leaf["feats"].items())
            k = len(feats)
            if k == 0:
                continue
            pattern = np.zeros(n, dtype=np.int64)  # bit j: the row satisfies every split on path feature j
            for j, (f, e) in enumerate(feats):
                ok = np.ones(n, dtype=bool)
                for thr, go_left in e["conds"]:
                    ok &= (columns[f] <= thr) if go_left else (columns[f] > thr)
                pattern |= ok.astype(np.int64) << j
            found, place = (np.arange(2**k), pattern) if 2**k <= n else np.unique(pattern, return_inverse=True)
            o = (found[:, None] >> np.arange(k) & 1).astype(float)
            values = tree["weight"] * leaf["value"] * _path_values(o, np.array([e["z"] for _, e in feats]))
            for j, (f, _) in enumerate(feats):
                phi[f] += values[place, j]
    return phi.T
