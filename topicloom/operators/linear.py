"""Linear learners trained by distributed gradient jobs.

Training rows stay on the executors as cached per-partition blocks (CSR
sparse TF-IDF or dense arrays). Each step broadcasts the current weights,
every partition computes its summed gradient for all outputs at once in NumPy,
the partial sums are reduced on the executors, and the driver applies the update
(Adam or plain gradient descent). One gradient - outputs x features - reaches the
driver in each step, however many partitions there are.

Supported objectives (``n`` rows, sample weights ``s``):

* ``logistic`` - one sigmoid output per column of Y (binary or one-vs-rest):
  mean of s (p - y) x plus W / (C n).
* ``softmax``  - multinomial cross-entropy with class weights.
* ``hinge``    - one-vs-rest L2 hinge: violators (y f < 1) contribute
  -s y x; the penalty gradient is ``reg * W / n``.

Every step sums the gradients of all rows, so results do not depend on how rows
are partitioned. Large models are multiplied in single precision and updated in
double precision.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.vectors import Block, build_blocks, margins, sum_matrices, with_ml_vectors


@dataclass
class LinearModel:
    """Weights (outputs x features), biases, the link and the classes."""
    W: np.ndarray
    b: np.ndarray
    link: str
    classes: list = field(default_factory=list)
    platt: np.ndarray | None = None  # rows (A, B) per output for Platt scaling
    history: list = field(default_factory=list)

    def probabilities(self, Z: np.ndarray) -> np.ndarray:
        return link_fn(self.link, Z, self.platt)


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def _softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _normalize(p):
    s = p.sum(axis=1, keepdims=True)
    return np.where(s == 0, p, p / np.where(s == 0, 1, s))


def link_fn(link: str, Z: np.ndarray, platt=None) -> np.ndarray:
    if link == "softmax":
        return _softmax(Z)
    if link == "sigmoid":
        return _sigmoid(Z)
    if link == "ovr_sigmoid":
        return _normalize(_sigmoid(Z))
    if link == "ovr_platt":
        A, B = platt[:, 0], platt[:, 1]
        return _normalize(_sigmoid(Z * A + B))
    if link == "platt":
        A, B = platt[:, 0], platt[:, 1]
        return _sigmoid(Z * A + B)
    if link == "margin":
        return Z
    raise ValueError(f"unknown link {link}")


def _targets(blk: Block, loss: str, n_out: int, pos_class=None) -> np.ndarray:
    """Y matrix for the block: 0/1 (logistic, softmax) or -1/+1 (hinge).

    Output k is positive for class ``pos_class[k]`` when given, else for
    class k (or class 1 with a single output)."""
    y = blk.y
    if pos_class is not None:
        Y = (y[:, None] == np.asarray(pos_class)[None, :]).astype(float)
    elif n_out == 1 and loss != "softmax":
        Y = (y == 1).astype(float)[:, None]
    else:
        Y = (y[:, None] == np.arange(n_out)[None, :]).astype(float)
    if loss == "hinge":
        Y = 2 * Y - 1
    return Y


def _sample_weights(blk: Block, loss: str, n_out: int, wpos, wneg, wclass, pos_class=None):
    y = blk.y
    if loss == "softmax":
        if wclass is None:
            S = np.ones((len(y), 1))
        else:
            S = np.asarray(wclass)[y][:, None]
    elif wpos is None:
        S = np.ones((len(y), n_out))
    else:
        Y01 = _targets(blk, "logistic", n_out, pos_class) > 0
        S = np.where(Y01, np.asarray(wpos)[None, :], np.asarray(wneg)[None, :])
    if loss != "softmax" and wclass is not None:
        S = S * np.asarray(wclass)[y][:, None]
    if blk.M is not None:
        S = S * blk.M
    return S


def _residual(blk, W, b, loss, n_out, wpos, wneg, wclass, data_scale, pos_class=None):
    Z = margins(blk, W, b)
    Y = _targets(blk, loss, n_out, pos_class)
    S = _sample_weights(blk, loss, n_out, wpos, wneg, wclass, pos_class)
    if loss == "logistic":
        R = S * (_sigmoid(Z) - Y)
    elif loss == "softmax":
        R = S * (_softmax(Z) - Y)
    else:
        R = np.where(Y * Z < 1, -S * Y, 0.0)
    return data_scale * R, Z, Y


def _block_gradient(blk: Block, W, b, loss, n_out, wpos, wneg, wclass, data_scale,
                    pos_class=None):
    R, Z, Y = _residual(blk, W, b, loss, n_out, wpos, wneg, wclass, data_scale, pos_class)
    gW = blk.transpose_times(R.astype(W.dtype), W.shape[1])
    return gW, R.sum(axis=0)


def _block_loss(blk: Block, W, b, loss, n_out):
    Z = margins(blk, W, b)
    if loss == "softmax":
        P = _softmax(Z)
        p = P[np.arange(len(blk.y)), blk.y]
        return float(-np.log(p + 1e-15).sum())
    P = _sigmoid(Z)
    Y = _targets(blk, "logistic", n_out)
    pt = np.where(Y == 1, P, 1 - P)
    return float(-np.log(pt + 1e-15).sum())


@dataclass
class Objective:
    loss: str                 # logistic | softmax | hinge
    n_out: int
    reg: float = 0.0          # gradient penalty: reg * W / n (or one value per output)
    data_scale: float = 1.0   # multiplies the data term (C for the GD SVM)
    wpos: list | None = None  # per-output weights of positives (logistic/hinge)
    wneg: list | None = None
    wclass: list | None = None  # per-class weights (softmax)
    pos_class: list | None = None  # positive class of each output (cascade stages)
    diagonal: bool = False    # output k sees only feature k (per-class Platt fits)


@dataclass
class Solver:
    kind: str = "adam"        # adam | gd
    lr: float = 0.01
    epochs: int = 100
    beta1: float | np.ndarray = 0.9  # Adam's decay rates, or one for each output
    beta2: float | np.ndarray = 0.999
    eps: float = 1e-8
    loss_epochs: tuple = ()   # epochs after which to record the training loss
    snapshots: tuple = ()     # epochs after which to keep a copy of the weights


SMALL_WEIGHTS = 20000
# After this many bytes of shuffled gradients their files are deleted.
SHUFFLED_MAX = 1_000_000_000


class GradientTrainer:
    """Runs a fixed number of full-batch steps of one objective over cached blocks."""

    def __init__(self, blocks, n_rows, n_features: int):
        self.blocks = blocks
        self.n = n_rows  # a number, or one row count per output when masked
        self.d = n_features
        self.sc = blocks.context
        self.snapshots: dict = {}
        self.shuffled = 0

    @classmethod
    def from_frame(cls, df: DataFrame, kind: str, n_features: int,
                   label_col: str = "y", mask_col: str | None = None) -> "GradientTrainer":
        """Cache ``df`` as blocks. With ``mask_col`` (an array of 0/1 per
        output), each output trains on its own rows and is normalised by its
        own row count."""
        blocks, n = build_blocks(df, kind, label_col, mask_col)
        if mask_col:
            n = blocks.map(lambda b: b.M.sum(axis=0)).reduce(lambda a, c: a + c)
            n = np.maximum(np.asarray(n, dtype=float), 1.0)[:, None]
        return cls(blocks, n, n_features)

    def release(self):
        self.blocks.unpersist()

    def masked_sums(self, pos_class: list) -> tuple[np.ndarray, ...]:
        """Per output: summed features and row counts of its positive and
        negative rows (within the mask) - binary naive Bayes statistics."""
        d = self.d

        def part(it):
            for blk in it:
                Y = _targets(blk, "logistic", len(pos_class), pos_class)
                M = blk.M if blk.M is not None else np.ones_like(Y)
                yield (blk.transpose_times(M * Y, d), blk.transpose_times(M * (1 - Y), d),
                       (M * Y).sum(axis=0), (M * (1 - Y)).sum(axis=0))

        return self.blocks.mapPartitions(part).treeReduce(
            lambda a, c: tuple(x + y for x, y in zip(a, c)))

    def confusions(self, models: list, n_classes: int) -> np.ndarray:
        """Confusion matrices (models x truth x prediction) of multiclass
        linear models ``(W, b)`` over the cached rows, in one pass; the
        prediction is the first largest margin (the argmax of softmax or of
        normalised one-vs-rest sigmoids alike)."""
        # Many large models: the driver drops its copy after the pass.
        shared = self.sc.broadcast(cloudpickle.dumps(models))

        def part(it):
            ms = pickle.loads(shared.value)
            for blk in it:
                out = np.zeros((len(ms), n_classes, n_classes))
                for i, m in enumerate(ms):
                    Z = m(blk) if callable(m) else margins(blk, m[0], m[1])
                    pred = np.argmax(Z, axis=1)
                    np.add.at(out[i], (blk.y, pred), 1)
                yield out

        total = self.blocks.mapPartitions(part).treeReduce(lambda a, c: a + c)
        shared.destroy()
        return total

    def stage_counts(self, models: list, pos_class: list) -> list:
        """Per model (W, b, threshold-on-margin), per output: tp, fp, fn over
        the masked rows. A row is positive when its margin is >= the model's
        threshold."""
        ms = models

        def part(it):
            for blk in it:
                Y = _targets(blk, "logistic", len(pos_class), pos_class) > 0
                M = (blk.M if blk.M is not None else np.ones(Y.shape)) > 0
                out = []
                for W, b, thr in ms:
                    P = margins(blk, W, b) >= thr
                    out.append(np.stack([(P & Y & M).sum(0), (P & ~Y & M).sum(0),
                                         (~P & Y & M).sum(0)]))
                yield np.stack(out)

        return self.blocks.mapPartitions(part).treeReduce(lambda a, c: a + c)

    def vote_hits(self, models: list, pos_class: list) -> tuple[np.ndarray, np.ndarray]:
        """Per output: rows that the mean sigmoid of ``models`` (W, b) puts on the right
        side of one half, and all rows, within the mask."""
        shared = self.sc.broadcast(models)

        def part(it):
            for blk in it:
                Y = _targets(blk, "logistic", len(pos_class), pos_class) > 0
                M = blk.M if blk.M is not None else np.ones(Y.shape)
                vote = sum(_sigmoid(margins(blk, W, b)) for W, b in shared.value) / len(shared.value)
                yield (M * ((vote >= 0.5) == Y)).sum(axis=0), M.sum(axis=0)

        total = self.blocks.mapPartitions(part).treeReduce(lambda a, c: (a[0] + c[0], a[1] + c[1]))
        shared.destroy()
        return total

    def _ship(self, value, size: int):
        """Small weights travel inside the task closure; large ones as a
        broadcast variable fetched once per executor."""
        if size <= SMALL_WEIGHTS:
            return None, value
        return self.sc.broadcast(value), None

    def _full_gradient(self, W, b, obj: Objective):
        if W.size > SMALL_WEIGHTS:
            W = np.asfortranarray(W, np.float32)
        bc, local = self._ship((W, b), W.size)
        o = obj

        def grad(it):
            Wb = local if bc is None else bc.value
            for blk in it:
                yield _block_gradient(blk, Wb[0], Wb[1], o.loss, o.n_out, o.wpos, o.wneg,
                                      o.wclass, o.data_scale, o.pos_class)

        gradients = self.blocks.mapPartitions(grad)
        if bc is None:
            return gradients.treeReduce(lambda a, c: (a[0] + c[0], a[1] + c[1]))
        total = sum_matrices(gradients.map(np.column_stack), self.sc.defaultParallelism, np.float32)
        # The driver keeps a copy of a variable that is only unpersisted.
        bc.destroy()
        self.shuffled += W.nbytes * self.blocks.getNumPartitions()
        if self.shuffled > SHUFFLED_MAX:
            # Spark deletes the files of a shuffle once its JVM has collected the RDD.
            del gradients
            self.sc._jvm.System.gc()
            self.shuffled = 0
        return total[:, :-1], total[:, -1].astype(float)

    def loss(self, W, b, obj: Objective) -> float:
        bc, local = self._ship((W, b), W.size)
        o = obj

        def part(it):
            Wb = local if bc is None else bc.value
            for blk in it:
                yield _block_loss(blk, Wb[0], Wb[1], o.loss, o.n_out)

        total = self.blocks.mapPartitions(part).sum()
        if bc is not None:
            bc.destroy()
        return total / self.n + float((W * W).sum()) * obj.reg / (2 * self.n)

    def fit(self, obj: Objective, solver: Solver) -> tuple[np.ndarray, np.ndarray, list]:
        W = np.zeros((obj.n_out, self.d))
        b = np.zeros(obj.n_out)
        mW, vW = np.zeros_like(W), np.zeros_like(W)
        mb, vb = np.zeros_like(b), np.zeros_like(b)
        history = []
        s = solver
        of = lambda values, k: np.ravel(values)[k] if np.ndim(values) else values
        for t in range(1, s.epochs + 1):
            gW, gb = self._full_gradient(W, b, obj)
            nn = self.n
            gb = gb / (nn[:, 0] if isinstance(nn, np.ndarray) else nn)
            c1, c2 = 1 - s.beta1 ** t, 1 - s.beta2 ** t
            # One output at a time, so that no step needs further copies of all weights.
            for k in range(obj.n_out):
                g = gW[k].astype(float) / of(nn, k) + of(obj.reg, k) * W[k] / of(nn, k)
                if obj.diagonal:
                    g = np.where(np.arange(self.d) == k, g, 0.0)
                if s.kind == "gd":
                    W[k] -= s.lr * g
                    continue
                b1, b2 = of(s.beta1, k), of(s.beta2, k)
                mW[k] = b1 * mW[k] + (1 - b1) * g
                vW[k] = b2 * vW[k] + (1 - b2) * g * g
                W[k] -= s.lr * (mW[k] / of(c1, k)) / (np.sqrt(vW[k] / of(c2, k)) + s.eps)
            if s.kind == "gd":
                b -= s.lr * gb
            else:
                mb = s.beta1 * mb + (1 - s.beta1) * gb
                vb = s.beta2 * vb + (1 - s.beta2) * gb * gb
                b -= s.lr * (mb / c1) / (np.sqrt(vb / c2) + s.eps)
            if t in s.loss_epochs:
                history.append((t, self.loss(W, b, obj)))
            if t in s.snapshots:
                self.snapshots[t] = (W.copy(), b.copy())
        return W, b, history


def balanced_ovr_weights(counts: np.ndarray) -> tuple[list, list]:
    """Per-class positive and negative weights n / (2 n_pos), n / (2 n_neg)."""
    n = counts.sum()
    pos = [n / (2 * c) if c else 0.0 for c in counts]
    neg = [n / (2 * (n - c)) if n - c else 0.0 for c in counts]
    return pos, neg


def balanced_class_weights(counts: np.ndarray) -> list:
    n, k = counts.sum(), len(counts)
    return [n / (k * c) if c else 0.0 for c in counts]


def fit_multinomial(rows: DataFrame, kind: str, n_features: int, n_classes: int, C: float = 1.0,
                    wclass: np.ndarray | None = None, max_iter: int = 100
                    ) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Weights, biases and the objective before and after every iteration.

    Minimises the class-weighted mean cross-entropy plus ``|W|^2 / (2 C n)``
    with MLlib's L-BFGS, so the result does not depend on how rows are
    partitioned. Biases are not penalised.
    """
    from pyspark.ml.classification import LogisticRegression

    rows = with_ml_vectors(rows, kind, n_features)
    weight = F.lit(1.0)
    if wclass is not None:
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in wclass]), F.col("y").cast("int") + 1)
    rows = rows.select("features", F.col("y").cast("double").alias("label"), weight.alias("weight"))
    total = rows.agg(F.count("*")).first()[0]
    model = LogisticRegression(family="multinomial", regParam=1.0 / (C * max(total, 1)), elasticNetParam=0.0,
                               standardization=False, maxIter=max_iter, tol=1e-6, weightCol="weight").fit(rows)
    W, b = np.zeros((n_classes, n_features)), np.full(n_classes, -1e3)
    found = model.coefficientMatrix.toArray()
    W[:len(found)], b[:len(found)] = found, model.interceptVector.toArray()
    return W, b, [float(x) for x in model.summary.objectiveHistory]
