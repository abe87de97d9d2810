"""Exact pairwise vector search on Spark without materialising every pair.

Both sides are numbered, split into hash blocks of about ``block_rows`` rows, and
every (left block, right block) pair meets in one co-grouped task. NumPy in the
task computes the block's distance matrix in bounded chunks and emits only what
the caller asks for: each left row's nearest right rows (plus exact ties at the
boundary), or the pairs under a distance threshold. A final window ranks the
emitted candidates with the caller's tie-breaking columns.

Optionally the blocks are formed inside groups (for example LSH buckets): then
only rows of the same group are compared.

The work is quadratic in the group size by definition of exact search; what this
bounds is memory per task and the rows that leave a task.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship the kernels with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each side is copied once per block of the other, so blocks are large; below that size a
# side is still cut into a few blocks, so that small inputs use several tasks.
BLOCK_ROWS = 65_536
SMALL_BLOCK_ROWS = 2048
FEWEST_BLOCKS = 6
# Upper bound on the distance matrix cells computed at once in a task.
CHUNK_CELLS = 4_000_000
# Rows that search their nearest ones together, and the cells compared at once for them.
NEAR_ROWS = 1024
NEAR_CELLS = 8_000_000
# Rows this little beyond the last nearest one are kept, since they are ties once distances are rounded to 9 decimals.
TIE = 2e-9
# Largest one-hot encoding of bucket codes in a task (128 MB).
ENCODED_CELLS = 32_000_000
PAIR_SCHEMA = T.StructType([
    T.StructField("_lid", T.LongType()),
    T.StructField("_rid", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])
COUNT_SCHEMA = "n long"


def number_rows(df: DataFrame, id_col: str = "_rid") -> DataFrame:
    """Give each row a unique 64-bit id. Materialise the result before reusing the ids."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _exact(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, step: int = 2048) -> np.ndarray:
    """Distances of the rows ``i`` of ``a`` and ``j`` of ``b``, summed in component order to equal those of ``functions.vectors.distance``."""
    total = np.zeros(len(i))
    for s in range(0, len(i), step):
        diff = a[i[s:s + step]] - b[j[s:s + step]]
        diff *= diff
        for component in diff.T.copy():
            total[s:s + step] += component
    return np.sqrt(total)


def _bucket_test(ha: np.ndarray, hb: np.ndarray):
    """Function of a slice of ``ha``: which of its rows agree with which rows of ``hb`` in at least one column.

    Each column's values are one-hot encoded once and the encodings multiplied, so the
    test is one matrix product; with many distinct values columns are compared one by one.
    """
    values = [np.unique(np.concatenate([ha[:, t], hb[:, t]]), return_inverse=True) for t in range(ha.shape[1])]
    if sum(len(v) for v, _ in values) * (len(ha) + len(hb)) <= ENCODED_CELLS:
        coded = np.hstack([np.eye(len(v), dtype=np.float32)[inv] for v, inv in values])
        left, right = coded[:len(ha)], coded[len(ha):].T
        return lambda rows: (left[rows] @ right) > 0.5

    def compare(rows: slice) -> np.ndarray:
        shared = np.zeros((len(ha[rows]), len(hb)), bool)
        for t in range(ha.shape[1]):
            shared |= ha[rows, t][:, None] == hb[None, :, t]
        return shared

    return compare


def _bounds(a: np.ndarray, b: np.ndarray, kind: type):
    """What a matrix product in the precision ``kind`` tells about squared distances.

    Returns (unit, product, low, slack). ``product`` of two slices is (squared distance - square of
    the row of ``a``) / 2 in ``unit``, never above the truth by more than ``slack`` of the row of ``a``
    and never below it by more than that and ``low`` of the row of ``b``.
    """
    scale = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) or 1.0
    share = 2 * (a.shape[1] + 8) * float(np.finfo(kind).eps)
    a, b = a / scale, b / scale
    an, bn = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    left = np.hstack([-a, np.ones((len(a), 1))]).astype(kind)
    right = np.hstack([b, (bn * (0.5 - share))[:, None]]).astype(kind)
    return scale * scale, (lambda i, j: left[i] @ right[j].T), (2 * share * bn).astype(kind), share * an + 1e-30


def _nearest(a: np.ndarray, b: np.ndarray, k: int, limits: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of a, row of b, distance): each row's ``k`` nearest rows of ``b`` with those at nearly the same distance.

    Single precision finds the few rows that may be near enough, and only their distances are
    summed exactly. Each row's limit falls while it meets more of ``b``. Where vectors lie so close
    together that single precision tells too few apart, double precision does.
    """
    k = min(k, len(b))
    bounds = {np.float32: _bounds(a, b, np.float32)}
    squares = np.einsum("ij,ij->i", a, a)
    found = []
    for start in range(0, len(a), NEAR_ROWS):
        rows = slice(start, start + NEAR_ROWS)
        own, an = a[rows], squares[rows]
        most = np.full(len(own), np.inf) if limits is None else limits[rows]
        ii, jj, dist = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        # Early limits are loose, so the first parts of b are short.
        at, n = 0, max(NEAR_ROWS, 8 * k)
        while at < len(b):
            columns = slice(at, at + n)
            for kind in (np.float32, np.float64):
                if kind not in bounds:
                    bounds[kind] = _bounds(a, b, kind)
                unit, product, low, slack = bounds[kind]
                half, slack, limit = product(rows, columns), slack[rows], most.copy()
                unknown = np.isinf(most)
                if unknown.any() and k <= half.shape[1]:
                    kth = np.partition(half[unknown] + low[columns], k - 1, axis=1)[:, k - 1]
                    limit[unknown] = np.sqrt(np.maximum(2 * unit * (kth + slack[unknown]) + an[unknown], 0))
                limit = ((limit + TIE) ** 2 - an) / (2 * unit) + slack
                near = half <= np.nextafter(limit.astype(kind), kind(np.inf))[:, None]
                if kind is np.float64 or np.count_nonzero(near) <= len(own) * (4 * k + 64):
                    break
            i, j = np.divmod(np.flatnonzero(near), near.shape[1])
            if len(i):
                ii, jj = np.concatenate([ii, i]), np.concatenate([jj, j + at])
                dist = np.concatenate([dist, _exact(own, i, b, j + at)])
                order = np.lexsort((dist, ii))
                ii, jj, dist = ii[order], jj[order], dist[order]
                first, end = np.searchsorted(ii, np.arange(len(own))), np.searchsorted(ii, np.arange(len(own)), side="right")
                full = end - first >= k
                most = most.copy()
                most[full] = np.minimum(most[full], dist[first[full] + k - 1])
                kept = dist <= most[ii] + TIE
                ii, jj, dist = ii[kept], jj[kept], dist[kept]
            at, n = at + n, min(2 * n, max(1, NEAR_CELLS // len(own)))
        found.append((ii + start, jj, dist))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _block_kernel(mode: str, k: int, threshold: float, exclude_same: bool,
                  coded: bool):
    def pairs(lid: np.ndarray, rid: np.ndarray, dist: np.ndarray) -> pa.Table:
        return pa.table({"_lid": pa.array(lid, pa.int64()), "_rid": pa.array(rid, pa.int64()), "distance": pa.array(dist, pa.float64())})

    def kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) == 0 or len(right) == 0:
            return pa.table({"n": pa.array([], pa.int64())}) if mode == "count" else pairs([], [], [])
        a, b = _matrix(left, "_vec"), _matrix(right, "_vec")
        lid, rid = left["_lid"].to_numpy(), right["_rid"].to_numpy()
        limits = left["_limit"].to_pandas().fillna(np.inf).to_numpy(np.float64) if "_limit" in left.column_names else None
        if mode == "knn" and not coded and not exclude_same:
            ii, jj, dist = _nearest(a, b, k, limits)
            return pairs(lid[ii], rid[jj], dist)
        if coded:
            shared_bucket = _bucket_test(_matrix(left, "_codes"), _matrix(right, "_codes"))
        bn = np.einsum("ij,ij->i", b, b)
        out_l, out_r, out_d = [], [], []
        n_close = 0
        step = max(1, CHUNK_CELLS // max(1, len(b)))
        for s in range(0, len(a), step):
            aa = a[s:s + step]
            an = np.einsum("ij,ij->i", aa, aa)
            d2 = an[:, None] + bn[None, :] - 2.0 * (aa @ b.T)
            slack = 1e-9 * (an[:, None] + bn[None, :] + 1.0)
            if exclude_same:
                d2[lid[s:s + step][:, None] == rid[None, :]] = np.inf
            if coded:
                d2[~shared_bucket(slice(s, s + step))] = np.inf
            if mode == "count":
                sure = d2 < threshold * threshold - slack
                n_close += int(np.count_nonzero(sure))
                ii, jj = np.nonzero(~sure & (d2 < threshold * threshold + slack))
                n_close += int(np.count_nonzero(_exact(aa, ii, b, jj) < threshold))
                continue
            if mode == "knn":
                kk = min(k, d2.shape[1])
                kth = np.partition(d2, kk - 1, axis=1)[:, kk - 1]
                keep = d2 <= (kth[:, None] + slack)
                if limits is not None:
                    keep &= d2 <= limits[s:s + step, None] ** 2 + slack
            else:
                keep = d2 < (threshold * threshold + slack)
            keep &= np.isfinite(d2)
            ii, jj = np.nonzero(keep)
            if len(ii) == 0:
                continue
            dist = _exact(aa, ii, b, jj)
            if mode == "join":
                ok = dist < threshold
                ii, jj, dist = ii[ok], jj[ok], dist[ok]
            out_l.append(lid[s:s + step][ii])
            out_r.append(rid[jj])
            out_d.append(dist)
        if mode == "count":
            return pa.table({"n": pa.array([n_close], pa.int64())})
        if not out_l:
            return pairs([], [], [])
        return pairs(np.concatenate(out_l), np.concatenate(out_r), np.concatenate(out_d))
    return kernel


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows), min(FEWEST_BLOCKS, math.ceil(n / SMALL_BLOCK_ROWS)))


def block_pairs(left: DataFrame, right: DataFrame, *, mode: str, k: int = 0,
                threshold: float = 0.0, exclude_same: bool = False,
                group_cols: list[str] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(_lid, _rid, distance) candidate pairs from numbered sides.

    ``left`` has (_lid, _vec[, group_cols]) and ``right`` (_rid, _vec[, group_cols]);
    both should be materialised. If both have ``_codes`` (one bucket code per hash
    table) only pairs whose codes agree in some table count. ``mode`` is ``knn`` (each left row's ``k`` nearest
    per block, ties at the boundary included, none beyond the row's ``_limit`` if ``left`` has that
    column), ``join`` (pairs with distance below ``threshold``) or ``count`` (only their number ``n`` in each
    pair of blocks, so that no pair leaves its task). ``exclude_same`` drops pairs with ``_lid == _rid``.
    With ``group_cols`` only rows of equal groups meet, and each group is split
    into blocks by its own size.
    """
    groups = group_cols or []
    # Fresh column identities, so both sides may come from one DataFrame.
    left = left.select(*[F.col(c).alias(c) for c in left.columns])
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    if groups:
        lsz = left.groupBy(*groups).agg(F.count(F.lit(1)).alias("_ln"))
        rsz = right.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rn"))
        sizes = lsz.join(rsz, groups).select(
            *groups,
            F.greatest(F.lit(1), F.ceil(F.col("_ln") / F.lit(block_rows))).cast("int").alias("_LB"),
            F.greatest(F.lit(1), F.ceil(F.col("_rn") / F.lit(block_rows))).cast("int").alias("_RB"))
        left = left.join(sizes, groups)
        right = right.join(sizes, groups)
        lb, rb = F.col("_LB"), F.col("_RB")
    else:
        lb = F.lit(_blocks(left.count(), block_rows))
        rb = F.lit(_blocks(right.count(), block_rows))
    codes = ["_codes"] if "_codes" in left.columns and "_codes" in right.columns else []
    limit = ["_limit"] if "_limit" in left.columns else []
    lx = left.select(*groups, "_lid", "_vec", *codes, *limit,
                     F.pmod(F.xxhash64("_lid"), lb).cast("int").alias("_lb"),
                     F.explode(F.sequence(F.lit(0), rb - 1)).alias("_rb"))
    rx = right.select(*groups, "_rid", "_vec", *codes,
                      F.pmod(F.xxhash64("_rid"), rb).cast("int").alias("_rb"),
                      F.explode(F.sequence(F.lit(0), lb - 1)).alias("_lb"))
    keys = [*groups, "_lb", "_rb"]
    kernel = _block_kernel(mode, k, threshold, exclude_same, bool(codes))
    return (lx.groupBy(*keys).cogroup(rx.groupBy(*keys))
            .applyInArrow(lambda l, r: kernel(l, r), COUNT_SCHEMA if mode == "count" else PAIR_SCHEMA))


def rank_pairs(pairs: DataFrame, k: int, order_cols: list) -> DataFrame:
    """Keep ranks 1..k per ``_lid`` ordered by distance, then ``order_cols``."""
    w = Window.partitionBy("_lid").orderBy(F.col("distance"), *order_cols)
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
