"""Nearest neighbours by inverted lists and an adaptive scan of dimensions.

Vectors are rotated at random, so every block of columns holds a fair share
of any distance. Inside a probed list the scan adds up squared distances block
by block. After each block a hypothesis test compares the partial distance
with what a candidate that could still enter the result would show by then,
and drops the others early. What is left gets its exact distance.

The index keeps the sample that its lists were fitted to. Its rows in the
lists that a query searches bound the query's result before the search
begins, so the test drops candidates from the first list on, and a list that
lies wholly beyond the bound is not searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 16  # columns added between two tests
SLACK = 2.1  # standard errors that a partial distance may lie above its expectation
STEP = 1024  # rows, and queries, compared at once
ROW_PAGE, QUERY_PAGE = 16_384, 32_768  # rows and queries of a list in one call


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` from each row of ``b``, up to rounding."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


@dataclass(frozen=True)
class Index:
    """List centres, each list's radius, the rotation, and the sample with the list of each of its rows."""

    centres: np.ndarray
    radii: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    sample_lists: np.ndarray

    def plan(self, queries: np.ndarray, held: np.ndarray, probes: int, k: int) -> Iterator[tuple[np.ndarray, float]]:
        """For each query the lists to search and a squared distance within which they hold ``k`` other rows.

        These are the ``probes`` nearest lists, or more until they hold
        enough rows, without those that lie wholly beyond the bound.
        """
        for start in range(0, len(queries), 256):
            some = queries[start:start + 256]
            far = squared_distances(some, self.centres)
            order = np.argsort(far, axis=1, kind="stable")
            # one of the rows may be the query's own
            enough = (held[order].cumsum(axis=1) <= k).sum(axis=1) + 1
            for near, gap, lists, count in zip(squared_distances(some, self.sample), far, order, np.maximum(enough, probes)):
                lists = lists[:count]
                searched = np.zeros(len(held), bool)
                searched[lists] = True
                near = near[searched[self.sample_lists]]
                bound = max(np.partition(near, k)[k], 0) * (1 + 1e-9) if len(near) > k else np.inf
                reach = np.sqrt(np.maximum(gap[lists], 0)) - self.radii[lists]
                yield lists[reach <= np.sqrt(bound) + 1e-6 * (1 + self.radii[lists])].astype(np.int32), float(bound)


def fit_centres(points: np.ndarray, lists: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres of about equal lists of the points, and the list of each point."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:lists]]
    for _ in range(rounds):
        own = nearest_centre(points, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres, nearest_centre(points, centres)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centre of each point."""
    parts = np.array_split(points, -(-len(points) // STEP) or 1)
    return np.concatenate([((centres**2).sum(axis=1) - 2 * p @ centres.T).argmin(axis=1) for p in parts])


def share_to_probe(points: np.ndarray, own: np.ndarray, centres: np.ndarray, k: int, recall: float) -> float:
    """The share of lists that holds ``recall`` of the sample's own neighbours, measured on up to 512 of its points."""
    tried = points[::-(-len(points) // 512)]
    near = np.argpartition(squared_distances(tried, points), min(k, len(points) - 1), axis=1)[:, :k + 1]
    place = np.argsort(np.argsort(squared_distances(tried, centres), axis=1), axis=1)
    return float(np.quantile(np.take_along_axis(place, own[near], axis=1), recall) + 1) / len(centres)


def scan(queries: np.ndarray, bounds: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of queries and rows of all pairs that may be among a query's ``k`` nearest; both are rotated.

    ``bounds`` are squared distances beyond which a query needs no row.
    """
    width, asked, found = rows.shape[1], [], []
    best = np.repeat(bounds[:, None], k, axis=1)
    for start in range(0, len(rows), STEP):
        ask, alive = np.arange(len(queries)), np.arange(start, min(start + STEP, len(rows)))
        partial = np.zeros((len(ask), len(alive)))
        # rounding must not part equal distances
        spare = 1e-12 * ((queries**2).sum(axis=1) + (rows[alive]**2).sum(axis=1).max())
        for column in range(0, width, BLOCK):
            block = slice(column, column + BLOCK)
            partial += squared_distances(queries[ask, block], rows[alive, block])
            seen = min(column + BLOCK, width)
            allowed = best[ask].max(axis=1) * (1 + 1e-9) * seen / width * (1 + (SLACK / seen**0.5 if seen < width else 0))**2
            partial[partial > (allowed + spare[ask])[:, None]] = np.inf
            keep = np.isfinite(partial)
            some, rest = keep.any(axis=1), keep.any(axis=0)
            if not some.all() or not rest.all():  # rows that no query wants any more, and queries that want none
                ask, alive, partial = ask[some], alive[rest], partial[np.ix_(some, rest)]
        if not partial.size:
            continue
        query, row = np.nonzero(np.isfinite(partial))
        asked.append(ask[query])
        found.append(alive[row])
        best[ask] = np.partition(np.concatenate([best[ask], partial], axis=1), k - 1, axis=1)[:, :k]
    return (np.concatenate(asked), np.concatenate(found)) if found else (np.empty(0, np.int64),) * 2


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97,
                       sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``; the query's own id is no
    candidate. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the exact distance in double precision; ties go to the smaller
    id.

    About the square root of the number of rows as many lists are fitted to
    at most ``sample`` vectors, chosen by a hash of their id. A query searches
    as many lists as hold the share ``recall`` of neighbours within that
    sample, so vectors with clear groups need few lists and those without
    need many. A query goes on to further lists until they hold ``k`` other rows.

    Null and zero vectors, and those with null or non-finite components, take
    no part. Nor do vectors of another length than most have (the greater
    length, if two are equally common). Lists and queries of any size are
    split into pages, so no task holds a whole hot list.
    """
    spark = vectors.sparkSession
    usable = """embedding is not null and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    vectors, queries = (t.where(usable).select("vec_id", F.col("embedding").cast("array<double>")) for t in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (t.where(F.size("embedding") == most["length"]) for t in (vectors, queries))
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    got = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()["embedding"]
    points = np.unique(np.stack(got.to_list()), axis=0)
    centres, own = fit_centres(points, max(1, min(len(points) // 8, round(most["count"]**0.5))))
    probes = round(len(centres) * share_to_probe(points, own, centres, k, recall))

    @F.pandas_udf("list int, gap double")
    def own_list(batch: pd.Series) -> pd.DataFrame:
        rows = np.stack(batch.to_list())
        lists = nearest_centre(rows, centres)
        return pd.DataFrame({"list": lists.astype(np.int32), "gap": np.sqrt(((rows - centres[lists])**2).sum(axis=1))})

    vectors = vectors.withColumn("own", own_list("embedding")).select("vec_id", "embedding", "own.*")
    held, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for row in vectors.groupBy("list").agg(F.count("*").alias("rows"), F.max("gap").alias("radius")).collect():  # a row per list
        held[row["list"]], radii[row["list"]] = row["rows"], row["radius"]
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(points.shape[1],) * 2))[0]
    index = spark.sparkContext.broadcast(Index(centres, radii, rotation, points, own))

    @F.pandas_udf("lists array<int>, bound double")
    def plan(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(index.value.plan(np.stack(batch.to_list()), held, probes, k), columns=["lists", "bound"])

    queries = queries.withColumn("plan", plan("vector")).select("query_id", "vector", "plan.bound", F.explode("plan.lists").alias("list"))
    asked = {row["list"]: row["count"] for row in queries.groupBy("list").count().collect()}
    pages = spark.createDataFrame([(n, -(-int(size) // ROW_PAGE), -(-asked[n] // QUERY_PAGE)) for n, size in enumerate(held)
                                   if size and n in asked], "list int, row_pages int, query_pages int")

    def paged(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row on one page of its own kind, once for every page of the other kind."""
        table = table.join(F.broadcast(pages), "list").withColumn(own, F.expr(f"pmod(xxhash64({table.columns[0]}), {own}_pages)"))
        return table.withColumn(other, F.explode(F.expr(f"sequence(0L, {other}_pages - 1L)"))).drop("row_pages", "query_pages")

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(rows) and len(asked):
            ids, plain = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_list())
            turned = plain @ index.value.rotation
            for start in range(0, len(asked), STEP):
                some = asked.iloc[start:start + STEP]
                names, vectors = some["query_id"].to_numpy(), np.stack(some["vector"].to_list())
                query, row = scan(vectors @ index.value.rotation, some["bound"].to_numpy(), turned, k + 1)
                other = names[query] != ids[row]
                query, row = query[other], row[other]
                far = np.sqrt(((plain[row] - vectors[query])**2).sum(axis=1))
                near = pd.DataFrame({"query_id": names[query], "vec_id": ids[row], "score": far})
                parts.append(near.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k))
        return pd.concat(parts[1:] or parts)

    key = ["list", "row", "query"]
    near = (paged(vectors.drop("gap"), "row", "query").groupBy(key).cogroup(paged(queries, "query", "row").groupBy(key))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.expr("row_number() over (partition by query_id order by score, vec_id)")
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
