"""Small-matrix solvers for penalised regressions given sufficient statistics.

Inputs are p x p cross products, never rows: the rows are reduced by Spark.
"""

from __future__ import annotations

import numpy as np


def soft(v: float, t: float) -> float:
    return np.sign(v) * max(abs(v) - t, 0.0)


def lasso_cd(corr: np.ndarray, rhs: np.ndarray, lam: float, active: np.ndarray,
             tol: float = 1e-13, max_sweeps: int = 100000, start: np.ndarray | None = None) -> np.ndarray:
    """Coordinate descent for min 1/2 g'Cg - r'g + lam |g|_1 (C = corr, unit diagonal).

    ``active`` marks coordinates allowed to move (constant features stay 0).
    """
    p = rhs.size
    g = np.zeros(p) if start is None else start.copy()
    grad = rhs - corr @ g
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if not active[j]:
                continue
            old = g[j]
            new = soft(grad[j] + corr[j, j] * old, lam) / corr[j, j]
            if new != old:
                delta = new - old
                grad -= corr[:, j] * delta
                g[j] = new
                biggest = max(biggest, abs(delta))
        if biggest <= tol * max(1.0, np.max(np.abs(g))):
            break
    return g


def lasso_solutions(corr: np.ndarray, rhs: np.ndarray, penalties: np.ndarray, active: np.ndarray,
                    max_rounds: int = 2000) -> np.ndarray:
    """Lasso coefficients at each of several falling penalties, one row per penalty.

    A few sweeps from the solution before suggest which coefficients are not
    zero; solving for these exactly ends the search once the result is optimal.
    """
    g, found = np.zeros(rhs.size), []
    for lam in penalties:
        for _ in range(max_rounds):
            g = lasso_cd(corr, rhs, lam, active, max_sweeps=4, start=g)
            on = np.flatnonzero(g)
            exact = np.zeros(rhs.size)
            try:
                exact[on] = np.linalg.solve(corr[np.ix_(on, on)], rhs[on] - lam * np.sign(g[on]))
            except np.linalg.LinAlgError:
                continue
            slack = np.abs(rhs - corr @ exact)[active]
            if np.array_equal(np.sign(exact), np.sign(g)) and slack.max(initial=0.0) <= lam * (1 + 1e-7):
                g = exact
                break
        found.append(g)
    return np.array(found)


def fused_path_knots(a: np.ndarray, b: np.ndarray, max_knots: int | None = None):
    """Dual path of min 1/2 beta'A beta - b'beta + lam sum |beta_{j+1} - beta_j|.

    Yields (lam, u) at every event from the largest lam down: 'hit' events,
    where a dual coordinate reaches the box and a group of equal neighbours
    splits, and 'leave' events, where a difference returns to zero.  With
    D the difference matrix, M = D A^-1 D' and c = D A^-1 b, the interior
    coordinates follow u_I = M_II^-1 (c_I - lam M_IB s_B) between events.
    """
    p = b.size
    d = np.diff(np.eye(p), axis=0)
    ainv_dt = np.linalg.solve(a, d.T)
    m = d @ ainv_dt
    c = d @ np.linalg.solve(a, b)
    mdim = p - 1
    boundary = np.zeros(mdim, dtype=bool)
    signs = np.zeros(mdim)
    lam_now = np.inf
    left_now: set[int] = set()
    events = []
    for _ in range(4 * mdim + 10):
        inter = ~boundary
        ii = np.flatnonzero(inter)
        bb = np.flatnonzero(boundary)
        if ii.size:
            mii = m[np.ix_(ii, ii)]
            av = np.linalg.solve(mii, c[ii])
            dv = (np.linalg.solve(mii, m[np.ix_(ii, bb)] @ signs[bb]) if bb.size
                  else np.zeros(ii.size))
        else:
            av = dv = np.zeros(0)
        best, kind, idx, sgn = 0.0, None, -1, 0.0
        for pos, i in enumerate(ii):
            for s in (1.0, -1.0):
                den = dv[pos] + s
                if den == 0:
                    continue
                t = av[pos] / den
                # Several groups may split at one penalty; a group that has just closed stays closed there.
                limit = lam_now * (1 - 1e-12) if i in left_now else lam_now * (1 + 1e-9)
                if 0 < t < limit and t > best:
                    best, kind, idx, sgn = min(t, lam_now), "hit", i, s
        if bb.size:
            ub = signs[bb]
            e = c[bb] - (m[np.ix_(bb, ii)] @ av if ii.size else 0.0)
            f = m[np.ix_(bb, bb)] @ ub - (m[np.ix_(bb, ii)] @ dv if ii.size else 0.0)
            for pos, i in enumerate(bb):
                if signs[i] * f[pos] < 0:
                    t = e[pos] / f[pos]
                    if 0 < t < lam_now * (1 - 1e-12) and t > best:
                        best, kind, idx, sgn = t, "leave", i, 0.0
        if kind is None:
            break
        if best < lam_now * (1 - 1e-12):
            left_now.clear()
        lam_now = best
        u = np.empty(mdim)
        u[ii] = av - lam_now * dv
        u[bb] = lam_now * signs[bb]
        if kind == "hit":
            boundary[idx] = True
            signs[idx] = sgn
            u[idx] = lam_now * sgn
        else:
            boundary[idx] = False
            signs[idx] = 0.0
            left_now.add(idx)
        events.append((kind, lam_now, u.copy()))
        if max_knots is not None and sum(k == "hit" for k, _, _ in events) >= max_knots:
            break
    else:
        raise RuntimeError("the penalty path did not end")
    return events


def fused_beta(a: np.ndarray, b: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Primal coefficients from a dual point: beta = A^-1 (b - D'u)."""
    p = b.size
    d = np.diff(np.eye(p), axis=0)
    return np.linalg.solve(a, b - d.T @ u)


def fused_dual_at(a: np.ndarray, b: np.ndarray, lam: float) -> np.ndarray:
    """Dual point of the fused regression at a given penalty ``lam``.

    Walks the path from the top; between events the interior coordinates are
    linear in the penalty, so the point at ``lam`` follows from the boundary
    set in force there.
    """
    p = b.size
    d = np.diff(np.eye(p), axis=0)
    m = d @ np.linalg.solve(a, d.T)
    c = d @ np.linalg.solve(a, b)
    boundary = np.zeros(p - 1, dtype=bool)
    signs = np.zeros(p - 1)
    for kind, t, u in fused_path_knots(a, b):
        if t < lam:
            break
        boundary = np.abs(np.abs(u) - t) <= 1e-9 * max(t, 1.0)
        signs = np.where(boundary, np.sign(u), 0.0)
    ii, bb = np.flatnonzero(~boundary), np.flatnonzero(boundary)
    u = np.empty(p - 1)
    if ii.size:
        mii = m[np.ix_(ii, ii)]
        rhs = c[ii] - (m[np.ix_(ii, bb)] @ (lam * signs[bb]) if bb.size else 0.0)
        u[ii] = np.linalg.solve(mii, rhs)
    u[bb] = lam * signs[bb]
    return u
