"""Approximate nearest neighbours by inner product, with one-bit codes.

Vectors are dealt to cells around centroids, and what is left of a vector after
its centroid is turned by a random rotation and kept as one sign bit per
dimension. From these bits and two correction scalars the inner product with a
query is estimated, with a bound on the error. A query looks at the cells with
the most promising centroids; in each, only vectors that the bounds allow among
the nearest are compared exactly.

The centroids, and how many cells a query has to look at, are fitted on bounded
samples. Every vector is indexed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.scratch import saved
from clickflow.llm.workers import ship_package
from clickflow.sources.tables import read_table

# Vectors per cell, aimed at, and the most cells there may be.
CELL_VECTORS = 4096
MOST_CELLS = 4096
# Vectors that the centroids are fitted on, for each cell.
SAMPLE_PER_CELL = 32
# Queries whose true neighbours set how many cells to look at, and the share of neighbours these must hold.
SAMPLE_QUERIES = 256
NEIGHBOURS_HELD = 0.98
# Rows of a task: cells with more vectors or queries are split.
TASK_VECTORS = 16_384
TASK_QUERIES = 2048
# Standard deviations that an estimate may be off; a true neighbour is rarely further out.
ERROR_WIDTH = 2.5


@dataclass(frozen=True)
class Codebook:
    """What turns vectors into codes: the cells' centroids and the rotation."""

    centroids: np.ndarray
    rotation: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell with the nearest centroid."""
        half = (self.centroids**2).sum(1) / 2
        return np.argmax(vectors @ self.centroids.T - half, axis=1)

    def nearest_cells(self, queries: np.ndarray) -> np.ndarray:
        """All cells for each query, the most promising first."""
        return np.argsort(-(queries @ self.centroids.T), axis=1, kind="stable")

    def codes(self, vectors: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(sign bits, length, agreement)`` of what is left of vectors after their centroid.

        ``agreement`` is the inner product of the unit vector with its own signs.
        """
        left = (vectors - self.centroids[cells]) @ self.rotation
        length = np.sqrt((left**2).sum(1))
        agreement = np.abs(left).sum(1) / np.maximum(length, 1e-300) / math.sqrt(left.shape[1])
        return np.packbits(left > 0, axis=1), length, np.where(length > 0, agreement, 1.0)


def estimates(queries: np.ndarray, codebook: Codebook, cell: int, bits: np.ndarray, length: np.ndarray,
              agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of queries with the coded vectors of a cell, and how far each may be off."""
    dims = queries.shape[1]
    turned = (queries @ codebook.rotation).astype("float32")
    signs = np.unpackbits(bits, axis=1, count=dims).astype("float32") * 2 - 1
    scale = length / agreement / math.sqrt(dims)
    centre = (queries @ codebook.centroids[cell])[:, None]
    spread = length * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / math.sqrt(max(dims - 1, 1))
    norms = np.sqrt((queries**2).sum(1))
    return centre + (turned @ signs.T) * scale, ERROR_WIDTH * np.outer(norms, spread) + 1e-6 * norms[:, None]


def nearest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, codebook: Codebook, cell: int,
            codes: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, inner product)`` of each query's ``k`` nearest in a cell; of equal ones, smaller ids.

    The best by estimate are compared exactly; so is every other vector that,
    within its error, may be nearer than the last of those.
    """
    found = []
    for start in range(0, len(queries), 128):
        part = queries[start : start + 128]
        value, error = estimates(part, codebook, cell, *codes)
        chosen = np.ones(value.shape, bool)
        if len(ids) > 2 * k:
            best = np.argpartition(value, -2 * k, axis=1)[:, -2 * k :]
            exact = np.einsum("id,ijd->ij", part, vectors[best])
            chosen = value + error >= np.partition(exact, -k, axis=1)[:, -k, None]
            np.put_along_axis(chosen, best, True, axis=1)
        query, vector = np.nonzero(chosen)
        product = np.einsum("ij,ij->i", part[query], vectors[vector])
        order = np.lexsort((ids[vector], -product, query))
        query, vector, product = query[order], vector[order], product[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[kept] + start, vector[kept], product[kept]))
    return tuple(map(np.concatenate, zip(*found)))


def matrix(column) -> np.ndarray:
    """A column of equally long lists as float64 rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("float64")
    return flat.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or NaN components that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame, seed: int = 0) -> Codebook:
    """Centroids from a bounded sample of ``vectors(vector)``, by a few rounds of k-means, and a rotation."""
    rows = vectors.count()
    cells = min(MOST_CELLS, max(1, round(rows / CELL_VECTORS)))
    size = cells * SAMPLE_PER_CELL
    drawn = vectors.orderBy(F.xxhash64("vector", F.lit(seed))).limit(size).select("vector")
    sample = matrix(drawn.toArrow()["vector"])
    draw = np.random.default_rng(seed)
    centroids = sample[draw.choice(len(sample), min(cells, len(sample)), replace=False)]
    dims = sample.shape[1]
    rotation = np.linalg.qr(draw.normal(size=(dims, dims)))[0]
    for _ in range(10):
        cell = Codebook(centroids, rotation).cells(sample)
        count = np.bincount(cell, minlength=len(centroids))[:, None]
        total = np.zeros_like(centroids)
        np.add.at(total, cell, sample)
        centroids = np.where(count > 0, total / np.maximum(count, 1), centroids)
    return Codebook(centroids, rotation)


def index(vectors: DataFrame, codebook: Codebook) -> DataFrame:
    """``vectors(id, vector)`` with their ``cell`` and code, stored."""
    ship_package()
    schema = "id bigint, vector array<double>, cell int, bits binary, length double, agreement double"

    def encode(batches):
        for batch in batches:
            rows = matrix(batch["vector"])
            cells = codebook.cells(rows)
            bits, length, agreement = codebook.codes(rows, cells)
            columns = [batch["id"], batch["vector"], cells.astype("int32"), [b.tobytes() for b in bits], length, agreement]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                names=["id", "vector", "cell", "bits", "length", "agreement"],
            )

    return saved(vectors.select("id", "vector").mapInArrow(encode, schema), "vector-index")


def cells_to_search(queries: DataFrame, indexed: DataFrame, codebook: Codebook, k: int) -> int:
    """How many cells hold ``NEIGHBOURS_HELD`` of the true neighbours of a bounded sample of queries.

    The sample's neighbours are found among all indexed vectors.
    """
    drawn = queries.orderBy(F.xxhash64("query")).limit(SAMPLE_QUERIES).select("vector").toArrow()
    if not len(drawn) or len(codebook.centroids) == 1:
        return 1
    sample = matrix(drawn["vector"])

    def best(batches):
        for batch in batches:
            product, cells = sample @ matrix(batch["vector"]).T, batch["cell"].to_numpy()
            top = np.argsort(-product, axis=1)[:, :k]
            query = np.repeat(np.arange(len(sample)), top.shape[1])
            columns = [pa.array(query), pa.array(cells[top.ravel()]), pa.array(np.take_along_axis(product, top, 1).ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "cell", "product"])

    products = indexed.select("vector", "cell").mapInArrow(best, "query bigint, cell int, product double")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("product")))
    true = products.withColumn("nth", nth).where(F.col("nth") <= k).select("query", "cell").toPandas()
    place = np.argsort(codebook.nearest_cells(sample), axis=1)[true["query"], true["cell"]]
    return 1 + int(np.quantile(place, NEIGHBOURS_HELD, method="higher"))


def search_cells(queries: DataFrame, indexed: DataFrame, codebook: Codebook, searched: int, k: int) -> DataFrame:
    """``(query, id, product)``: the ``k`` nearest of ``queries(query, vector)`` in each part of the cells they search.

    A cell with many vectors or queries is split, and each part of its vectors
    meets each part of its queries in a task of bounded size.
    """

    def route(batches):
        for batch in batches:
            cells = codebook.nearest_cells(matrix(batch["vector"]))[:, :searched]
            row = np.repeat(np.arange(batch.num_rows), cells.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["query"].take(row), batch["vector"].take(row), pa.array(cells.ravel().astype("int32"))],
                names=["query", "vector", "cell"],
            )

    routed = saved(queries.select("query", "vector").mapInArrow(route, "query bigint, vector array<double>, cell int"),
                   "routed-queries")
    parts = indexed.groupBy("cell").agg(F.expr(f"int(ceil(count(*) / {TASK_VECTORS}))").alias("of_vectors")).join(
        routed.groupBy("cell").agg(F.expr(f"int(ceil(count(*) / {TASK_QUERIES}))").alias("of_queries")), "cell"
    )
    parts = F.broadcast(parts)  # MOST_CELLS rows at most

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        mine = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(own)
        return rows.join(parts, "cell").select(*rows.columns, mine, every)

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asking = vectors["id"].to_numpy(), queries["query"].to_numpy()
        found: tuple = ((), (), ())
        if len(ids) and len(asking):
            rows = matrix(vectors["vector"])
            bits = np.frombuffer(b"".join(vectors["bits"].to_pylist()), "uint8").reshape(len(ids), -1)
            codes = (bits, vectors["length"].to_numpy(), vectors["agreement"].to_numpy())
            cell = vectors["cell"][0].as_py()
            query, vector, product = nearest(matrix(queries["vector"]), ids, rows, k, codebook, cell, codes)
            found = (asking[query], ids[vector], product)
        kinds = {"query": pa.int64(), "id": pa.int64(), "product": pa.float64()}
        return pa.table([pa.array(c, kind) for c, kind in zip(found, kinds.values())], names=list(kinds))

    keys = ["cell", "of_vectors", "of_queries"]
    return (
        dealt(indexed, "id", "of_vectors", "of_queries").groupBy(*keys)
        .cogroup(dealt(routed, "query", "of_queries", "of_vectors").groupBy(*keys))
        .applyInArrow(compare, "query bigint, id bigint, product double")
    )


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest vectors of each query, by inner product.

    Both tables have ``id`` and ``vector``. Ranks start at 1, equal scores go to
    smaller ids, and a vector with the query's own id is left out. ``score`` is
    the exact inner product in double precision. A vector that is null, zero or
    holds a null, NaN or infinite component takes no part, nor does one whose
    length is not the most common one. Of many equal vectors each query can only
    get the first few, so the others are not searched, and equal queries are
    searched once.
    """
    double = F.col("vector").cast("array<double>").alias("vector")
    rows, asked = (df.where(usable(F.col("vector"))).select(F.col("id").cast("bigint"), double) for df in (vectors, queries))
    common = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 0
    rows, asked = (df.where(F.size("vector") == dims) for df in (rows, asked))
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = saved(rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth"), "vectors")
    distinct = saved(asked.groupBy("vector").agg(F.min("id").alias("query")), "queries")
    if not common:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    codebook = fit(rows)
    indexed = index(rows, codebook)
    searched = cells_to_search(distinct, indexed, codebook, k)
    found = search_cells(distinct, indexed, codebook, searched, k + 1)
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("product"), "id"))
    near = F.struct((-F.col("product")).alias("far"), "id")
    lists = (
        found.withColumn("nth", best).where(F.col("nth") <= k + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(near)).alias("near"))
    )
    own = asked.join(distinct.join(lists, "query").select("vector", "near"), "vector")
    others = own.select(F.col("id").alias("query_id"), F.slice(F.filter("near", lambda x: x.id != F.col("id")), 1, k).alias("near"))
    ranked = others.select("query_id", F.posexplode("near").alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "near.id", (-F.col("near.far")).alias("score"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_neighbours(vectors.where(F.col("id") % 20 == 0), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
