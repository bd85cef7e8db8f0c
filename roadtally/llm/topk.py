"""Exact search for the vectors of largest inner product with each query.

Vectors are put in order of descending length, dealt to lanes by it and packed
into blocks.  All vectors are turned by the same rotation, whose first axes (by
singular value decomposition of the whole set) carry most of their length.  The
first few coordinates give a partial sum; by Cauchy-Schwarz the rest can add no
more than the product of the remaining lengths.  The exact product is computed
only where that bound reaches the query's best scores so far.

The block of the longest vectors is searched first, for all queries.  A query's
scores there tell how long a vector must be to do better, so queries are put in
order of that length, packed, and sent only to lanes that hold such vectors.
A task holds one group of queries while the blocks of a lane stream past it.
Components are whole numbers: ``floor(SCALE * x)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from roadtally.llm.common import read_table, stored

SCALE = 1024
TOP = 10
# Vectors in a block, and queries compared with them at once.
BLOCK, STEP = 4096, 512
# Coordinates of the partial sums.
HEAD = 16
# Queries that a task holds, about.
GROUP = 1 << 16
# Lanes of vectors, told apart by length, at most.  Each of them gets its own copy of the queries.
LENGTH_STEPS = 64
# Products up to this are exact in double precision.
EXACT = 2.0**53
# Lengths up to this can be multiplied in single precision.
SINGLE = 1e15
# Share of pairs within their bounds from which whole products are quicker than single ones.
MANY = 1 / 64
BLOCK_SCHEMA = "lane int, longest double, ids binary, vectors binary"
QUERY_SCHEMA = "group int, reach int, ids binary, vectors binary, floors binary"
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``whole`` (scaled components, rounded down) and ``norm`` of the usable rows.

    Rows without an id, and vectors that are null or hold null, NaN or infinite components, take no part.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite).select("vec_id", F.transform(x, lambda v: F.floor(v * SCALE).cast("double")).alias("whole"))
    return whole.withColumn("norm", F.sqrt(F.aggregate("whole", F.lit(0.0), lambda s, v: s + v * v)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, : len(v)] = v
    return out


def _packed_matrix(matrix: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as hold them all."""
    most = np.abs(matrix).max(initial=0)
    return matrix.astype(next((k for k in ("<i2", "<i4") if most <= np.iinfo(k).max), "<f8")).tobytes()


def _unpacked_matrix(data: bytes, rows: int, width: int) -> np.ndarray:
    kind = {2: "<i2", 4: "<i4", 8: "<f8"}[len(data) // (rows * width)]
    return np.frombuffer(data, kind).reshape(rows, width)


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, largest singular value first, as columns.

    Tasks return sums of outer products, so the driver gets ``width`` squared numbers from each.
    """

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.whole, width)
            x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
            total += x.T @ x
        yield pd.DataFrame({"row": range(width), "sums": list(total)})

    sums = np.zeros((width, width))
    parts = vectors.select("whole").mapInPandas(gram, "row int, sums array<double>")
    for row, *values in parts.groupBy("row").agg(*[F.sum(F.col("sums")[i]) for i in range(width)]).collect():
        sums[row] = values
    return np.linalg.eigh(sums)[1][:, ::-1]


def _packed(width: int, lanes: int):
    """Packs the rows of each partition, in their order, into blocks of one lane."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at : at + BLOCK]
                yield pd.DataFrame({
                    "lane": [int(rows.part.iloc[0]) % lanes], "longest": [rows.norm.max()],
                    "ids": [rows.vec_id.to_numpy("<i8").tobytes()], "vectors": [_packed_matrix(_matrix(rows.whole, width))],
                })

    return pack


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of matching rows; beyond the range of 64-bit numbers they stay at its ends."""
    if not len(queries) or (np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1)).max() < EXACT:
        return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)
    sums = [sum(int(a) * int(b) for a, b in zip(q, v)) for q, v in zip(queries, vectors)]
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in sums], np.int64)


class Side:
    """Queries or vectors with their lengths, first coordinates and the length of the rest."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, axes: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.norms, self.heads = np.empty(len(ids)), np.empty((len(ids), HEAD + 1))
        for at in range(0, len(ids), BLOCK):
            part = slice(at, at + BLOCK)
            turned = matrix[part].astype(float) @ axes
            self.norms[part] = np.linalg.norm(turned, axis=1)
            self.heads[part] = np.column_stack([turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)])


class Search:
    """The best scores of some queries among the blocks that they have met; ``floors`` are scores that they must reach."""

    def __init__(self, queries: Side, floors: np.ndarray):
        self.queries, self.floors = queries, floors.copy()
        none = (np.empty(0, np.int64),) * 3
        # For each STEP queries: place of the query, vec_id and score.
        self.best = [none] * -(-len(floors) // STEP)

    def meet(self, block: Side) -> None:
        kind = np.float32 if max(self.queries.norms.max(), block.norms.max()) < SINGLE else np.float64
        heads, matrix = block.heads.astype(kind).T, block.matrix.astype(kind).T
        for k, at in enumerate(range(0, len(self.floors), STEP)):
            part = slice(at, at + STEP)
            # More than rounding can take from a sum of so many products.
            slack = 2 * np.finfo(kind).eps * (len(matrix) + 8) * self.queries.norms[part] * block.norms.max() + 1e-6
            least = (self.floors[part] - slack).astype(kind)[:, None]
            near = self.queries.heads[part].astype(kind) @ heads >= least
            if np.count_nonzero(near) > MANY * near.size:
                products = self.queries.matrix[part].astype(kind) @ matrix
                if len(block.ids) > TOP:
                    # One more than TOP, as a query's own row may be among them.
                    tenth = np.partition(products, -TOP - 1, axis=1)[:, -TOP - 1] if np.isneginf(least).any() else least[:, 0]
                    least = np.maximum(least, (tenth - 2 * slack).astype(kind)[:, None])
                near = products >= least
            i, j = np.divmod(np.flatnonzero(near), len(block.ids))
            if len(i):
                self._take(k, i + at, j, block)

    def _take(self, k: int, i: np.ndarray, j: np.ndarray, block: Side) -> None:
        """Keeps the best of what is known and the pairs of query ``i`` and vector ``j``."""
        scores = np.concatenate([
            exact_products(self.queries.matrix[i[a : a + BLOCK]].astype(float), block.matrix[j[a : a + BLOCK]].astype(float)) for a in range(0, len(i), BLOCK)
        ])
        good = (self.queries.ids[i] != block.ids[j]) & (scores >= self.floors[i])
        i, ids, scores = (np.concatenate(pair) for pair in zip(self.best[k], (i[good], block.ids[j[good]], scores[good])))
        # ~x falls as x rises, for every 64-bit number.
        order = np.lexsort((ids, ~scores, i))
        i, ids, scores = i[order], ids[order], scores[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        last = rank == TOP - 1
        self.floors[i[last]] = np.maximum(self.floors[i[last]], scores[last])
        self.best[k] = tuple(x[rank < TOP] for x in (i, ids, scores))

    def found(self) -> Iterator[pd.DataFrame]:
        for i, ids, scores in self.best:
            yield pd.DataFrame({"query_id": self.queries.ids[i], "vec_id": ids, "score": scores})


def _search_one(queries: DataFrame, block: Row, width: int, axes: np.ndarray) -> DataFrame:
    """The best scores of each query within one block."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = np.frombuffer(block.ids, "<i8")
        vectors = Side(ids, _unpacked_matrix(block.vectors, len(ids), width), axes)
        for batch in batches:
            if len(batch):
                search = Search(Side(batch.vec_id.to_numpy("<i8"), _matrix(batch.whole, width), axes), np.full(len(batch), -np.inf))
                search.meet(vectors)
                yield from search.found()

    return queries.select("vec_id", "whole").mapInPandas(search, FOUND_SCHEMA)


def _search_pairs(pairs: DataFrame, width: int, axes: np.ndarray) -> DataFrame:
    """Scores that may be among the best, from rows in order of lane and group: first packed queries, then the blocks that they meet."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, packs, search = None, [], None
        for row in (r for batch in batches for r in batch.itertuples()):
            if (row.lane, row.group) != cell:
                if search:
                    yield from search.found()
                cell, packs, search = (row.lane, row.group), [], None
            ids = np.frombuffer(row.ids, "<i8")
            matrix = _unpacked_matrix(row.vectors, len(ids), width)
            if row.floors is not None:
                packs.append((ids, matrix, np.frombuffer(row.floors)))
            elif packs:
                if search is None:
                    ids_asked, asked, floors = (np.concatenate(parts) for parts in zip(*packs))
                    search = Search(Side(ids_asked, asked, axes), floors)
                search.meet(Side(ids, matrix, axes))
        if search:
            yield from search.found()

    return pairs.mapInPandas(search, FOUND_SCHEMA)


def _packed_queries(queries: DataFrame, blocks: DataFrame, lanes: int, width: int, groups: int) -> DataFrame:
    """``queries`` (vec_id, whole, norm, floor) packed, with ``reach``: lanes from there on hold no vector long enough."""
    lengths = np.full(lanes, -1.0)
    for lane, longest in blocks.groupBy("lane").agg(F.max("longest")).collect():
        lengths[lane] = longest
    lengths = np.maximum.accumulate(lengths[::-1])[::-1]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.iloc[at : at + STEP]
                yield pd.DataFrame({
                    "group": [int(part.part.iloc[0]) % groups], "reach": [int((lengths >= part.least.min()).sum())],
                    "ids": [part.vec_id.to_numpy("<i8").tobytes()], "vectors": [_packed_matrix(_matrix(part.whole, width))],
                    "floors": [part.floor.to_numpy("<f8").tobytes()],
                })

    # A little less than the length needed, as lengths are rounded.
    least = F.when(F.col("floor") > 0, F.col("floor") / F.col("norm") * (1 - 1e-9)).otherwise(0.0)
    ordered = queries.withColumn("least", least).repartitionByRange(groups, "least", "vec_id").sortWithinPartitions("least", "vec_id")
    return stored(ordered.withColumn("part", F.spark_partition_id()).mapInPandas(pack, QUERY_SCHEMA).where("reach > 0"), "query-packs")


def top_products(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``TOP`` rows of ``vectors`` (vec_id, embedding) with the highest product with each row of ``queries``.

    Returns query_id, rank (int, from 1), vec_id and score (long); ties go to
    the smaller vec_id, and a row with the query's own id is no candidate.
    Shorter vectors count as ending in zeros.  Of query rows that share an id
    the one with the least vector counts; repeated rows of ``vectors`` are
    candidates each.
    """
    whole = stored(whole_vectors(vectors), "vectors")
    asked = stored(whole_vectors(queries).groupBy("vec_id").agg(F.min(F.struct("whole", "norm")).alias("v")).select("vec_id", "v.*"), "queries")
    count, width = whole.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("whole")), F.lit(0))).first()
    width = max(width, asked.agg(F.max(F.size("whole"))).first()[0] or 0, HEAD + 1)
    axes, lanes = rotation(whole, width), min(LENGTH_STEPS, -(-count // BLOCK)) or 1
    ordered = whole.repartitionByRange(lanes, F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
    packed = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(_packed(width, lanes), BLOCK_SCHEMA)
    blocks = stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")

    longest = blocks.select("longest", "block").orderBy(F.desc("longest"), "block").first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    is_longest = F.col("block") == longest.block
    near = stored(_search_one(asked, blocks.where(is_longest).first(), width, axes), "top-longest")
    full = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").cast("double").alias("floor"))
    bounded = asked.join(full.where(F.col("n") == TOP).drop("n"), "vec_id", "left").fillna(float("-inf"), "floor")

    groups = -(-asked.count() // GROUP) or 1
    packs = _packed_queries(bounded, blocks, lanes, width, groups)
    sent = packs.withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
    reached = packs.groupBy("group").agg(F.max("reach").alias("reach"))
    met = blocks.where(~is_longest).join(F.broadcast(reached), F.col("lane") < F.col("reach"))
    columns = ["lane", "group", "longest", "ids", "vectors", "floors"]
    # Queries have no length here, and so come first.
    pairs = sent.withColumn("longest", F.lit(None).cast("double")).select(columns).unionByName(met.withColumn("floors", F.lit(None).cast("binary")).select(columns))
    # More parts than cells, so that few cells share a task.
    dealt = pairs.repartition(2 * lanes * groups, "lane", "group").sortWithinPartitions("lane", "group", F.desc_nulls_first("longest"))
    found = near.unionByName(_search_pairs(dealt, width, axes))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark, data_dir: str) -> DataFrame:
    """Best matches among all embeddings for those whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
