"""Whitening of embeddings: leading components with unit variance and no correlation.

The spectrum of the vectors' covariance is built up one vector at a time. A
vector, centred on the mean so far, adds a rank-one matrix to the scatter; the
new eigenvalues are the roots of a secular equation and the eigenvectors follow
from them. Every task keeps the leading part of such a spectrum, and spectra of
tasks are merged by the same rank-one updates. This gives a basis that is close
to the true one. One more pass over the vectors projects them on that basis,
completed to the whole space, and a Rayleigh-Ritz step in it leaves components
to double precision.

Vectors are compared as whole numbers, 256 to a unit, so that sums and distances
are exact. Each distinct vector counts once when the components are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.texts import stored

UNIT = 256
COMPONENTS = 4
# Directions that a spectrum keeps while it is built.
KEPT = 8
# A task deals its vectors over this many spectra, which numpy updates together.
LANES = 64
# Steps that halve the interval of a root; the last pass over the vectors sets the precision.
HALVINGS = 26
EPS = np.finfo(float).eps
STATES = "part long, state array<double>"


def take_ordered(order: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Each lane's entries in the given order."""
    return [np.take_along_axis(a, order if a.ndim == 2 else order[:, :, None], 1) for a in arrays]


def deflate(poles: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, ...]:
    """Directions that an update changes come first, by rising pole; the others get weight 0.

    A direction with hardly any weight stays as it is. Of two with equal poles,
    one is turned away from the update and then stays as well.
    """
    scale = poles.max(1) + (weights**2).sum(1)
    slight = np.abs(weights) * np.sqrt((weights**2).sum(1))[:, None] <= EPS * scale[:, None]
    weights = np.where(slight, 0, weights)

    def ordered() -> list[np.ndarray]:
        return take_ordered(np.argsort(np.where(weights == 0, np.inf, poles), 1, kind="stable"), poles, weights, basis)

    poles, weights, basis = ordered()
    for i in range(poles.shape[1] - 1):
        equal = (weights[:, i] != 0) & (weights[:, i + 1] != 0) & (poles[:, i + 1] - poles[:, i] <= EPS * scale)
        if equal.any():
            length = np.where(equal, np.hypot(weights[:, i], weights[:, i + 1]), 1)
            cos = np.where(equal, weights[:, i + 1] / length, 1)[:, None]
            sin = np.where(equal, weights[:, i] / length, 0)[:, None]
            first, second = basis[:, i].copy(), basis[:, i + 1].copy()
            basis[:, i], basis[:, i + 1] = cos * first - sin * second, sin * first + cos * second
            weights[:, i + 1] = np.where(equal, length, weights[:, i + 1])
            weights[:, i] = np.where(equal, 0, weights[:, i])
    return tuple(ordered())


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a diagonal matrix plus a rank-one one, and their distances from the poles.

    Each root lies between its pole and the next. It is sought as a distance
    from the nearer of the two, so that no digits are lost. ``poles`` and
    ``weights`` come from :func:`deflate`, a row per lane.
    """
    squares = weights**2
    active = weights != 0
    followed = np.pad(active[:, 1:], ((0, 0), (0, 1)))
    gaps = np.where(followed, np.pad(np.diff(poles), ((0, 0), (0, 1))), squares.sum(1)[:, None])

    def secular(distances: np.ndarray, offset: np.ndarray) -> np.ndarray:
        terms = squares[:, None] / (distances - offset[:, :, None])
        return 1 + np.where(active[:, None], terms, 0).sum(2)

    upper = secular(poles[:, None] - poles[:, :, None], gaps / 2) < 0
    nearest = np.arange(poles.shape[1]) + (upper & followed)
    origin = np.take_along_axis(poles, nearest, 1)
    distances = poles[:, None] - origin[:, :, None]
    low = np.where(upper, np.where(followed, -gaps / 2, gaps / 2), 0)
    high = np.where(upper, np.where(followed, 0, gaps), gaps / 2)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = secular(distances, middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    offset = np.where(active, (low + high) / 2, 0)
    return np.where(active, origin + offset, poles), offset[:, :, None] - distances


def add_direction(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading spectrum of each lane's matrix after adding ``added`` times its transpose.

    ``values`` has a row per lane, ``vectors`` a matrix with a unit vector per value.
    """
    weights = (vectors @ added[:, :, None])[:, :, 0]
    rest = added - (weights[:, None] @ vectors)[:, 0]
    rest -= ((vectors @ rest[:, :, None]).transpose(0, 2, 1) @ vectors)[:, 0]
    length = np.linalg.norm(rest, axis=1, keepdims=True)
    length[length <= 8 * EPS * np.linalg.norm(added, axis=1, keepdims=True)] = 0
    unit = rest / np.where(length, length, np.inf)

    poles, weights, basis = deflate(
        np.pad(values, ((0, 0), (0, 1))), np.hstack([weights, length]), np.concatenate([vectors, unit[:, None]], 1)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        roots, away = secular_roots(poles, weights)
        # Weights for which the roots found are exact make the new vectors orthogonal.
        active, own = weights != 0, np.eye(poles.shape[1], dtype=bool)
        ratios = np.where(own, away, away / (poles[:, :, None] - poles[:, None]))
        ratios = np.where(active[:, :, None] & active[:, None], ratios, 1)
        exact = np.where(active, np.copysign(np.sqrt(np.abs(ratios.prod(1))), weights), 0)
        turned = np.where(active[:, :, None], np.where(active[:, None], exact[:, None] / away, 0), own)
    turned /= np.linalg.norm(turned, axis=2, keepdims=True)
    order = np.argsort(-roots, 1, kind="stable")[:, : values.shape[1]]
    return tuple(take_ordered(order, roots, turned @ basis))


@dataclass
class Spectra:
    """Number, sum and leading spectrum of the scatter of vectors, for several lanes."""

    n: np.ndarray
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(lanes: int, size: int) -> Spectra:
        kept = min(KEPT, size)
        return Spectra(*(np.zeros(s) for s in ((lanes, 1), (lanes, size), (lanes, kept), (lanes, kept, size))))

    def add(self, found: np.ndarray) -> None:
        """Add one vector to each of the first lanes."""
        lanes = slice(0, len(found))
        n = self.n[lanes]
        centred = found - self.sums[lanes] / np.maximum(n, 1)
        self.values[lanes], self.vectors[lanes] = add_direction(
            self.values[lanes], self.vectors[lanes], centred * np.sqrt(n / (n + 1))
        )
        self.n[lanes] += 1
        self.sums[lanes] += found

    def merged(self) -> Spectra:
        """All lanes in one: half of them take in the other half until one is left."""
        lanes = self
        while len(lanes.n) > 1:
            half = (len(lanes.n) + 1) // 2
            other = Spectra.empty(half, lanes.sums.shape[1])
            for name in ("n", "sums", "values", "vectors"):
                getattr(other, name)[: len(lanes.n) - half] = getattr(lanes, name)[half:]
            n = lanes.n[:half], other.n
            apart = lanes.sums[:half] / np.maximum(n[0], 1) - other.sums / np.maximum(n[1], 1)
            spectrum = add_direction(
                lanes.values[:half], lanes.vectors[:half], apart * np.sqrt(n[0] * n[1] / np.maximum(n[0] + n[1], 1))
            )
            for k in range(other.values.shape[1]):
                spectrum = add_direction(*spectrum, other.vectors[:, k] * np.sqrt(other.values[:, k : k + 1]))
            lanes = Spectra(n[0] + n[1], lanes.sums[:half] + other.sums, *spectrum)
        return lanes

    def flat(self) -> np.ndarray:
        """A row of numbers per lane."""
        return np.hstack([self.n, self.sums, self.values, self.vectors.reshape(len(self.n), -1)])

    @staticmethod
    def unflat(rows: np.ndarray, size: int) -> Spectra:
        kept = min(KEPT, size)
        n, sums, values, vectors = np.split(rows, np.cumsum([1, size, kept]), 1)
        return Spectra(n, sums, values, vectors.reshape(len(rows), kept, size))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def gathered(
    fit: DataFrame, start: Callable[[Iterator[np.ndarray]], np.ndarray], merge: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """What ``start`` finds in the vectors of each task, merged in two steps of many tasks and of one."""
    out = to_arrow_schema(StructType.fromDDL(STATES))

    def table(part: int, state: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([state], out.field("state").type)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        filled = (matrix(b.column(0)) for b in batches if b.num_rows)
        first = next(filled, None)
        if first is not None:
            yield table(TaskContext.get().partitionId(), start(x for part in ([first], filled) for x in part))

    def combine(states: pa.Table) -> pa.Table:
        merged = merge(matrix(states["state"].combine_chunks()))
        return pa.Table.from_batches([table(0, merged)])

    parts = fit.select("x").mapInArrow(run, STATES)
    some = parts.groupBy(F.pmod("part", F.lit(LANES))).applyInArrow(combine, STATES)
    found = some.groupBy("part").applyInArrow(combine, STATES).first()
    return None if found is None else np.array(found["state"])


@dataclass
class Whitening:
    """The fitted components: unit ``directions`` as columns, with their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates with unit variance; a component without variance gives NaN."""
        spread = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
        return (vectors - self.sums / self.n) @ self.directions / spread

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times ``n``, exact; None if beyond 64 bits."""
        apart = vectors * self.n - self.sums.astype(np.int64)
        if float(np.abs(apart).max(initial=0)) ** 2 * vectors.shape[1] < 2**62:
            return (apart * apart).sum(1).tolist()
        exact = [sum(int(v) ** 2 for v in row) for row in apart]
        return [d if d < 2**63 else None for d in exact]


def fit_whitening(fit: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Find the components of the vectors ``x`` of length ``size``; None without vectors."""

    def build(parts: Iterator[np.ndarray]) -> np.ndarray:
        spectra = Spectra.empty(LANES, size)
        for part in parts:
            for start in range(0, len(part), LANES):
                spectra.add(part[start : start + LANES])
        return spectra.merged().flat()[0]

    state = gathered(fit, build, lambda rows: Spectra.unflat(rows, size).merged().flat()[0])
    if state is None:
        return None
    found = Spectra.unflat(state[None], size)
    n, sums = int(found.n[0, 0]), found.sums[0]
    basis = np.linalg.qr(np.hstack([found.vectors[0].T, np.eye(size)]))[0]

    def project(parts: Iterator[np.ndarray]) -> np.ndarray:
        scatter = np.zeros((size, size))
        for part in parts:
            projected = (part - sums / n) @ basis
            scatter += projected.T @ projected
        return scatter.ravel()

    scatter = gathered(fit, project, lambda rows: rows.sum(0)).reshape(size, size) / n
    values, turned = np.linalg.eigh(scatter)
    values, turned = values[::-1][:components], turned[:, ::-1][:, :components]
    total = float(np.trace(scatter))
    # What rounding leaves of a component without variance is no variance.
    values = np.where(values > size * EPS * total, values, 0)
    return Whitening(n, sums, basis @ turned, values, total)


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """The largest difference between the covariance of the whitened vectors and the identity."""

    def covariance(parts: Iterator[np.ndarray]) -> np.ndarray:
        whitened = [model.apply(part)[:, model.variances > 0] for part in parts]
        return sum(w.T @ w for w in whitened).ravel()

    used = int((model.variances > 0).sum())
    if used == 0:
        return None
    found = gathered(fit, covariance, lambda rows: rows.sum(0)).reshape(used, used)
    return float(np.abs(found / model.n - np.eye(used)).max())


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every vector.

    Vectors that are null, empty or hold a null, NaN or infinite entry are left
    out, and so are those shorter than the longest. Every other row gives a row
    per component, also if it repeats another. A component in which the vectors
    don't differ has a null ``whitened``. ``deviation`` is null beyond 64 bits.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * UNIT)).alias("x")
    rows = stored(vectors.where(usable & (F.size(column) > 0)).select("vec_id", whole), "whole-vectors")
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    size = rows.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, size, components)
    error = identity_error(fit, model)
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explained = model.variances / model.total_variance if model.total_variance else None
        for batch in batches:
            if batch.num_rows:
                found, many = matrix(batch.column("x")), len(model.variances)
                row = np.repeat(np.arange(len(found)), many)
                columns = [
                    batch.column("vec_id").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(found))),
                    pa.repeat(model.n, len(row)),
                    pa.array(model.deviations(found), pa.int64()).take(pa.array(row)),
                    pa.array(model.apply(found).ravel(), from_pandas=True),
                    pa.nulls(len(row), pa.float64()) if explained is None else pa.array(np.tile(explained, len(found))),
                    pa.array([error] * len(row), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=out)

    return rows.select("vec_id", "x").mapInArrow(run, schema)
