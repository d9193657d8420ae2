"""Numeric kernels for one series: total-variation smoothing and fused-lasso paths.

These run inside grouped pandas functions, one series (bounded by its number
of days) at a time; Spark partitions the series across tasks.
"""

from __future__ import annotations

from collections import deque
from heapq import heappop, heappush

import numpy as np

#: Points of a straight piece from which array operations beat a loop, and most pieces found by them.
LONG_PIECE, MAX_LONG_PIECES = 16, 64
#: Most rounds in which a known trend is mended before a new one is found.
MAX_MENDS = 30


def tv_denoise(z: np.ndarray, w: np.ndarray, lam: float) -> np.ndarray:
    """Exact minimiser of 1/2 sum w_i (z_i - t_i)^2 + lam sum |t_{i+1} - t_i|.

    Taut-string method: with cumulative weights W and cumulative weighted
    values S, the cumulative fit T is the shortest path from (0, 0) to
    (W_n, S_n) through the tube |S_k - T_k| <= lam, and t_i is its slope on
    [W_{i-1}, W_i].  Two queues hold the taut paths from the last fixed bend to
    the newest points of the tube's upper and lower wall.  A point enters and
    leaves each queue once, so time grows in proportion to the length.  Long
    straight pieces at the start are found by array operations first.
    """
    z = np.asarray(z, dtype=float)
    n = z.size
    if n <= 1 or lam <= 0:
        return z.copy()
    w = np.asarray(w, dtype=float)
    total, middle = np.cumsum(w), np.cumsum(w * z)
    mean = middle[-1] / total[-1]
    if np.max(np.abs(middle - mean * total)) <= lam:  # a straight string fits the tube
        return np.full(n, mean)
    walls = middle + lam, middle - lam
    walls[0][-1] = walls[1][-1] = middle[-1]
    bends, slopes, bend_x, bend_y = _long_pieces(total, *walls)
    start = bends[-1] + 1 if bends else 0
    if start == n:
        return np.repeat(slopes, np.diff(bends, prepend=-1))
    xs = total.tolist()
    walls = walls[0].tolist(), walls[1].tolist()
    upper, lower = deque(), deque()

    def reach(k, y, own, other, side):
        """Stretch the path of one wall (side 1: upper, -1: lower) to its point k."""
        nonlocal bend_x, bend_y
        x = xs[k]
        while own:
            _, last_x, last_y, last_slope = own[-1]
            slope = (y - last_y) / (x - last_x)
            if side * (slope - last_slope) > 0:
                own.append((k, x, y, slope))
                return
            own.pop()
        slope = (y - bend_y) / (x - bend_x)
        while other and side * (other[0][3] - slope) > 0:
            at, bend_x, bend_y, fixed = other.popleft()
            bends.append(at)
            slopes.append(fixed)
            slope = (y - bend_y) / (x - bend_x)
        own.append((k, x, y, slope))

    for k in range(start, n - 1):
        reach(k, walls[0][k], upper, lower, 1)
        reach(k, walls[1][k], lower, upper, -1)
    reach(n - 1, float(middle[-1]), upper, lower, 1)
    bends += [point[0] for point in upper]
    slopes += [point[3] for point in upper]
    return np.repeat(slopes, np.diff(bends, prepend=-1))


def _long_pieces(xs: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[list[int], list[float], float, float]:
    """Leading straight pieces of the taut string: their last points and slopes, and the last bend.

    From a bend the string runs straight while the steepest slope that the lower wall
    asks for stays below the flattest that the upper wall allows.  Where they cross, it
    bends at the wall point that gave the limit.  Stops once pieces get too short for
    array operations to pay.
    """
    n, at, x, y = xs.size, -1, 0.0, 0.0
    bends, slopes = [], []
    while at < n - 1 and len(bends) < min(MAX_LONG_PIECES, 4 + at // LONG_PIECE):
        ahead = 4 * LONG_PIECE
        while True:
            part = slice(at + 1, at + 1 + ahead)
            run = xs[part] - x
            highest, lowest = (upper[part] - y) / run, (lower[part] - y) / run
            most, least = np.minimum.accumulate(highest), np.maximum.accumulate(lowest)
            crossed = least > most
            k = int(crossed.argmax())
            if crossed[k] or at + ahead >= n - 1:
                break
            ahead *= 4
        if not crossed[k]:
            bends.append(n - 1)
            slopes.append(float(highest[-1]))
            break
        wall, limits = (upper, -highest[:k]) if lowest[k] > most[k - 1] else (lower, lowest[:k])
        j = k - 1 - int(limits[::-1].argmax())
        slopes.append(float(highest[j] if wall is upper else lowest[j]))
        at += 1 + j
        x, y = float(xs[at]), float(wall[at])
        bends.append(at)
    return bends, slopes, x, y


def _mended_trend(z: np.ndarray, w: np.ndarray, lam: float, near: np.ndarray) -> np.ndarray | None:
    """The trend of :func:`tv_denoise`, found by moving the steps of a ``near`` one; None if that takes long.

    Steps that go the wrong way are dropped, and a piece that leaves the tube gets a step
    where it is furthest outside.  A trend without either is the minimiser.
    """
    total, middle = (np.concatenate(([0.0], np.cumsum(v))) for v in (w, w * z))
    edge = lam + 1e-12 * (lam + np.abs(middle).max())
    # Ends of pieces count from 1; the string starts at 0 and ends on the last value.
    rise = np.zeros(total.size)
    rise[1:-1] = np.sign(near[1:] - near[:-1])
    rise[0] = rise[-1] = 1.0
    for _ in range(MAX_MENDS):
        at = rise.nonzero()[0]
        side = rise[at]
        string = middle[at] + lam * side
        string[0], string[-1] = 0.0, middle[-1]
        where = total[at]
        slopes = (string[1:] - string[:-1]) / (where[1:] - where[:-1])
        wrong = (slopes[1:] - slopes[:-1]) * side[1:-1] <= 0
        if wrong.any():
            rise[at[1:-1][wrong]] = 0.0
            continue
        lengths = at[1:] - at[:-1]
        trend = slopes.repeat(lengths)
        off = middle[1:] - trend * total[1:] - (string[1:] - slopes * where[1:]).repeat(lengths)
        out = np.abs(off)
        most = np.maximum.reduceat(out, at[:-1])
        if most.max() <= edge:
            return trend
        new = ((out == most.repeat(lengths)) & (out > edge)).nonzero()[0]
        rise[new + 1] = -np.sign(off[new])
    return None


def trend_objective(y, x, w, lam, beta, t) -> float:
    r = y - t - x @ beta
    return 0.5 * float(np.sum(w * r * r)) + lam * float(np.sum(np.abs(t[1:] - t[:-1])))


def trend_violation(y, x, w, lam, beta, t) -> float:
    """Scaled distance from optimality of a trend fit (0 at the optimum).

    With r = y - t - x.beta and u_j = sum_{i<=j} w_i r_i: u_n must be 0,
    |u_j| at most lam, and x' W r zero; the largest breach is divided by lam.
    """
    r = y - t - x @ beta
    u = np.cumsum(w * r)
    parts = [abs(u[-1]) if u.size else 0.0,
             float(np.max(np.maximum(np.abs(u) - lam, 0.0))) if u.size else 0.0]
    if x.shape[1]:
        parts.append(float(np.max(np.abs(x.T @ (w * r)))))
    return max(parts) / lam if lam > 0 else max(parts)


def fit_trend(y: np.ndarray, x: np.ndarray, w: np.ndarray, lam: float,
              tol: float = 1e-8, max_iter: int = 200):
    """Weighted piecewise-constant trend plus unpenalised linear effects.

    Minimises 1/2 sum w_i (y_i - t_i - x_i.beta)^2 + lam sum |t_{i+1} - t_i|.
    For fixed beta the trend is ``tv_denoise(y - x beta)``; the reduced
    objective in beta is convex, piecewise quadratic and smooth, with
    gradient -x' W r.  Newton steps use the Hessian of the current piece,
    x~' W x~ with x~ the columns minus their weighted means on each trend
    segment (minimum-norm solve), and a backtracking line search; a gradient
    step is the fallback.  Stops when the scaled certificate is below ``tol``.

    Returns (beta, trend, iterations, violation).
    """
    n, p = x.shape
    beta = np.zeros(p)
    xw = x * w[:, None]
    steepest = max(float(np.linalg.eigvalsh(xw.T @ x)[-1]) if p else 0.0, 1e-12)

    def evaluate(b, near=None):
        z = y - x @ b
        t = None if near is None or lam <= 0 or n < 2 else _mended_trend(z, w, lam, near)
        if t is None:
            t = tv_denoise(z, w, lam)
        return trend_objective(y, x, w, lam, b, t), t

    f, t = evaluate(beta)
    it = 0
    for it in range(1, max_iter + 1):
        r = y - t - x @ beta
        g = x.T @ (w * r)
        if p == 0 or np.max(np.abs(g)) <= tol * max(lam, 1.0):
            break
        starts = np.concatenate(([0], np.flatnonzero(t[1:] != t[:-1]) + 1, [n]))
        means = np.add.reduceat(xw, starts[:-1]) / np.add.reduceat(w, starts[:-1])[:, None]
        xt = x - means.repeat(starts[1:] - starts[:-1], axis=0)
        h = (xt * w[:, None]).T @ xt
        d = np.linalg.lstsq(h, g, rcond=1e-12)[0]
        # A trend that follows every day leaves only rounding errors in the Hessian.
        curved = np.trace(h) > 1e-20 * steepest
        slope = float(g @ d)
        if 0 <= slope <= 1e-15 * f:  # the gain left is below rounding
            break
        step_ok = False
        if slope > 0 and curved:
            s, nt = 1.0, t
            while s > 1e-12 and s * slope > 1e-16 * f:  # smaller gains are lost in rounding
                nb = beta + s * d
                nf, nt = evaluate(nb, nt)
                if nf <= f - 1e-4 * s * slope:
                    beta, f, t, step_ok = nb, nf, nt, True
                    break
                s *= 0.5
        if not step_ok:
            nb = beta + g / steepest
            nf, nt = evaluate(nb, t)
            if nf >= f:
                break
            beta, f, t = nb, nf, nt
    return beta, t, it, trend_violation(y, x, w, lam, beta, t)


def knot_path(y: np.ndarray) -> np.ndarray:
    """All knots of the 1-D fused-lasso path of ``y``, largest first.

    theta(lam) minimises 1/2 sum (y_i - theta_i)^2 + lam sum |theta_{i+1} - theta_i|.
    As lam grows from 0, adjacent groups only merge, and a group's value moves
    linearly: theta_g = (sum_g - lam * s_g) / n_g with s_g the sum of the signs
    of its differences to its neighbours; a merged group's sign sum is the sum
    of its parts' (their signs towards each other cancel).  The merge times of neighbouring
    groups are kept in a heap; each merge is one knot (ties counted
    separately).  Merges at lam = 0 (equal neighbours) are not knots.
    """
    y = np.asarray(y, dtype=float)
    n = y.size
    if n < 2:
        return np.zeros(0)
    # Plain numbers: single elements of arrays are several times slower here.
    sums = y.tolist()
    cnt = [1] * n
    left = list(range(-1, n - 1))
    right = list(range(1, n + 1))
    right[-1] = -1
    steps = np.sign(np.diff(y, prepend=y[0], append=y[-1]))
    sgn = (steps[:-1] - steps[1:]).tolist()
    heap = []
    # A group's merge with its right neighbour counts only under the group's latest number.
    latest = [0] * n
    number = 0
    pairs = range(n - 1)
    knots = []
    lam = 0.0
    while True:
        for a in pairs:
            b = right[a]
            if a < 0 or b < 0:
                continue
            number += 1
            latest[a] = number
            cnt_a, cnt_b = cnt[a], cnt[b]
            num = sums[a] * cnt_b - sums[b] * cnt_a
            if num == 0:
                heappush(heap, (lam, a, number))
                continue
            den = sgn[a] * cnt_b - sgn[b] * cnt_a
            if den != 0:
                t = num / den
                if t >= lam:
                    heappush(heap, (t, a, number))
                elif t >= lam - 1e-12 * max(1.0, abs(t)):
                    heappush(heap, (lam, a, number))
        while heap:
            t, a, known = heappop(heap)
            if latest[a] == known:
                break
        else:
            break
        lam = t
        if lam > 0:
            knots.append(lam)
        b = right[a]
        sums[a] += sums[b]
        cnt[a] += cnt[b]
        sgn[a] += sgn[b]
        latest[a] = latest[b] = -1
        right[a] = right[b]
        if right[b] >= 0:
            left[right[b]] = a
        pairs = (left[a], a)
    return np.array(sorted(knots, reverse=True))


def first_knot(y: np.ndarray) -> tuple[float | None, int | None]:
    """max_j |sum_{i<=j} (y_i - mean)| over j < n, and the first j attaining it."""
    y = np.asarray(y, dtype=float)
    if y.size < 2:
        return None, None
    c = np.cumsum(y - y.mean())[:-1]
    j = int(np.argmax(np.abs(c)))
    return float(abs(c[j])), j


def lasso_identity_fit(y: np.ndarray, delta: float) -> np.ndarray:
    """Fit of the lasso on an identity design with intercept, penalty delta = N lam.

    The intercept c solves sum clip(y_i - c, -delta, delta) = 0 (midpoint of
    the solution interval when it is not unique) and the fit is
    y_i - clip(y_i - c, -delta, delta).
    """
    y = np.asarray(y, dtype=float)
    if y.size == 0 or delta <= 0:
        return y.copy()
    br = np.unique(np.concatenate((y - delta, y + delta)))
    g = np.clip(y[None, :] - br[:, None], -delta, delta).sum(axis=1)
    scale = delta * y.size
    zero = np.abs(g) <= 1e-12 * scale
    if zero.any():
        idx = np.flatnonzero(zero)
        c = 0.5 * (br[idx[0]] + br[idx[-1]])
    else:
        k = int(np.flatnonzero(g > 0)[-1])
        c = br[k] + (br[k + 1] - br[k]) * g[k] / (g[k] - g[k + 1])
    return y - np.clip(y - c, -delta, delta)
