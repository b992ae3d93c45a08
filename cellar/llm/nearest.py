"""Exact nearest vectors by inner product, with branch and bound over columns.

Candidates are laid out column by column.  Scores grow a block of dimensions at
a time; after each block, what the remaining dimensions could still add is
bounded by the lengths of the remaining parts of both vectors, and candidates
that cannot reach the best scores found so far are dropped from the columns.

Queries are stored as a table in the shared folder.  Every task holds one
partition of candidates and reads the queries a batch at a time, so neither
side is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.storage import file_system, qualified
from cellar.session import new_run_dir

BLOCK = 16
QUERY_BATCH = 4096
SEED = 512


def whole_vector(vector: Column) -> Column:
    """True for a vector that is there and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of floor(256 * x), shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(256.0 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(lengths) and (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


class Columns:
    """The candidates of a partition, column by column, with the lengths of what remains."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(-np.einsum("nd,nd->n", rows, rows), kind="stable")  # long vectors score high
        self.ids, rows = ids[order], rows[order]
        self.columns = np.ascontiguousarray(rows.T)
        self.most = np.abs(rows).max(initial=0.0)
        squares = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], BLOCK), axis=1) if rows.shape[1] else rows
        self.rest = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1].T)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than ``own``, ties to the smaller id."""
        size = len(query)
        if self.most * np.abs(query).max(initial=0.0) * size >= 2.0**53:  # beyond exact doubles
            exact = [sum(int(a) * int(b) for a, b in zip(query, row, strict=True)) for row in self.columns.T]
            scores = np.array([min(max(s, -(1 << 63)), (1 << 63) - 1) for s in exact], dtype=np.int64)
            return self._top(np.arange(len(self.ids)), scores, own, k)
        starts = range(0, size, BLOCK)
        remaining = [np.sqrt((query[s:] ** 2).sum()) for s in starts]
        seed = np.flatnonzero(self.ids[:SEED] != own)
        first = query @ self.columns[:, seed]
        least = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
        alive, scores = np.arange(len(self.ids)), np.zeros(len(self.ids))
        for i, s in enumerate(starts):
            bound = scores + remaining[i] * self.rest[i, alive] * (1 + 1e-9) + 1e-6
            fit = bound >= least
            if not fit.all():
                alive, scores = alive[fit], scores[fit]
            part = self.columns[s: s + BLOCK]
            scores = scores + query[s: s + BLOCK] @ (part if len(alive) == len(self.ids) else part[:, alive])
        return self._top(alive, scores.astype(np.int64), own, k)

    def _top(self, alive: np.ndarray, scores: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        other = self.ids[alive] != own
        ids, scores = self.ids[alive][other], scores[other]
        if len(scores) > k:
            fit = scores >= np.partition(scores, -k)[-k]
            ids, scores = ids[fit], scores[fit]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, folder: str | None = None) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    ``vectors`` has vec_id and embedding, of which components count as
    floor(256 * x); ``is_query`` picks the queries among its rows.  Returns
    query_id, rank (from 1), vec_id and score, ties going to the smaller vec_id.
    Vectors that are NULL or hold NULL, NaN or infinite components take no part,
    nor do rows without a vec_id.  Rows with the same vec_id are one query; as
    candidates each counts, except for the query of that id.  A shorter vector
    counts as filled up with zeros.  Scores beyond 64 bits stop at the limit.
    Other columns are ignored; an empty table gives no rows.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).filter(F.col("vec_id").isNotNull() & whole_vector(F.col("embedding")))
    path = qualified(vectors.sparkSession, f"{folder or new_run_dir(vectors.sparkSession, 'nearest')}/queries")
    usable.filter("is_query").select("vec_id", "embedding").dropDuplicates(["vec_id"]).write.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), None) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        table = table.combine_chunks()
        own = table.column(1).chunk(0)
        width = int(np.diff(own.offsets.to_numpy()).max())
        ids = table.column(0).to_numpy()
        columns = Columns(ids, _matrix(own, width))
        fs, inner = file_system(path)
        for batch in pads.dataset(inner, filesystem=fs, format="parquet").to_batches(batch_size=QUERY_BATCH):
            if not batch.num_rows:
                continue
            queries = batch.column(1)
            size = max(width, int(np.diff(queries.offsets.to_numpy()).max()))
            if size > width:
                columns, width = Columns(ids, _matrix(own, size)), size
            found = []
            for query_id, query in zip(batch.column(0).to_pylist(), _matrix(queries, size), strict=True):
                near, scores = columns.best(query_id, query, k)
                found.append((np.full(len(near), query_id), near, scores))
            yield pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)],
                                  names=["query_id", "vec_id", "score"])

    near = usable.select("vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
