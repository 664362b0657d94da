"""Approximate nearest neighbours by a permutation index.

A few hundred vectors serve as pivots. Every vector is represented by its nearest pivots in
order, and posted in the inverted list of each of them with the pivot's place in that order.
Vectors that see the pivots in similar orders are near each other: a query reads the lists of
its own nearest pivots, ranks the vectors it meets there by the footrule distance, the sum of
the differences of the places, and only the best are compared by their real distance.

The vectors are cut into blocks, each with its own inverted file, and so are the queries;
every block of queries visits every block of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatefold.llm.workspace import Workspace

PIVOTS = 256
"""Pivots, the vectors with the smallest hashes of their ids."""
NEIGHBOURS = 10
POSTED = 64
"""Nearest pivots under which a vector is posted, and whose lists a query reads."""
RERANKED = 0.1
"""Share of a block that is compared by real distance; at least a hundred times the neighbours."""
BLOCK_ROWS = 8192


def usable(vector: Column) -> Column:
    """Whether a vector has finite components and is not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Per vector, its nearest pivots from near to far."""
    gaps = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(gaps, axis=1, kind="stable")[:, :posted]


def _inverted_file(seen: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per pivot, the vectors that have it among their nearest, and its place with each."""
    by_pivot = np.argsort(seen, axis=None, kind="stable")
    rows, places = np.divmod(by_pivot, seen.shape[1])
    ends = np.cumsum(np.bincount(seen.ravel(), minlength=pivots))[:-1]
    return list(zip(np.split(rows, ends), np.split(places, ends), strict=True))


def _search(pivots: np.ndarray, neighbours: int, posted: int, reranked: float) -> Callable[[pa.Table], pa.Table]:
    posted = min(posted, len(pivots))

    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("vec_id").to_numpy()
        vectors = pc.list_flatten(rows.column("embedding")).to_numpy().reshape(len(ids), -1)
        asked = rows.column("asked").to_numpy()
        queries, data = vectors[asked], vectors[~asked]
        query_ids, data_ids = ids[asked], ids[~asked]
        found = []
        if len(queries) and len(data):
            lists = _inverted_file(_nearest_pivots(data, pivots, posted), len(pivots))
            most = min(len(data), max(100 * neighbours, int(reranked * len(data))))
            for query_id, query, seen in zip(query_ids.tolist(), queries, _nearest_pivots(queries, pivots, posted), strict=True):
                # A pivot missing from an order counts as just behind its end. The footrule distance
                # then falls, from that of vectors without a common pivot, by twice this sum.
                common = np.zeros(len(data), np.int32)
                for place, pivot in enumerate(seen):
                    members, places = lists[pivot]
                    common[members] += posted - np.maximum(places, place)
                best = np.argpartition(-common, most - 1)[:most]
                gaps = np.sqrt(((data[best] - query) ** 2).sum(axis=1))
                nearest = np.lexsort((data_ids[best], gaps))[:neighbours + 1]  # the query is among them
                found += zip([query_id] * len(nearest), data_ids[best][nearest].tolist(), gaps[nearest].tolist())
        columns = zip(*found) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(
    vectors: DataFrame,
    asked: Column,
    neighbours: int = NEIGHBOURS,
    pivots: int = PIVOTS,
    posted: int = POSTED,
    reranked: float = RERANKED,
) -> DataFrame:
    """The nearest other vectors of those that ``asked`` selects, by Euclidean distance.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Returns query_id, rank
    (from 1), vec_id and score (the distance), ties by smaller vec_id; a query has fewer rows
    when there are fewer vectors. NULL or zero vectors, and those with a NULL, infinite or NaN
    component, neither ask nor are found, and neither do those of another length than most
    vectors have (of equally common lengths, the greatest counts). Equal vectors are compared once: of each set of copies, those with the smallest ids are found. Rows that
    repeat a vec_id count once. An empty table gives no rows.
    """
    work = Workspace(vectors.sparkSession, "nearest-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), asked.alias("asked"))
    rows = work.write(rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"]), "vectors")
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    rows = rows.where(F.size("embedding") == (lengths[0]["length"] if lengths else 0))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("embedding").collect()
    search = _search(np.array([r[0] for r in chosen], np.float64), neighbours, posted, reranked)

    # One vector stands for all its copies. A query that is a copy needs one id more than it returns.
    smallest = F.slice(F.array_sort(F.collect_list("vec_id")), 1, neighbours + 1)
    salted = rows.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt")).agg(smallest.alias("ids"))
    copies = work.write(
        salted.groupBy("embedding").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, neighbours + 1).alias("ids"))
        .withColumn("vec_id", F.col("ids")[0]),
        "copies",
    )
    queries = rows.where("asked")
    blocks = lambda df: max(1, -(-df.count() // BLOCK_ROWS))
    data_blocks, query_blocks = blocks(copies), blocks(queries)
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    tiles = copies.select("vec_id", "embedding", F.lit(False).alias("asked"), own(data_blocks).alias("data"), spread(query_blocks).alias("query")).union(
        queries.select("vec_id", "embedding", F.lit(True), spread(data_blocks).alias("data"), own(query_blocks).alias("query"))
    )
    near = tiles.groupBy("data", "query").applyInArrow(search, "query_id long, vec_id long, score double")
    ids = copies.select("vec_id", F.explode("ids").alias("copy"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "copy"))
    return near.join(ids, "vec_id").where("copy <> query_id").select(
        "query_id", order.alias("rank"), F.col("copy").alias("vec_id"), "score"
    ).where(F.col("rank") <= neighbours)
