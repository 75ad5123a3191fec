"""Near-duplicate vectors by cosine, found with a small-world graph for each shard.

Each shard of the distinct vectors is indexed by a task of its own and stored.
Each pair of shards then meets once: the vectors of one are searched in the
graph of the other. A search widens its beam while partners fill it, and while
an audit, which compares some of the queries with the whole shard, finds
partners missing.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import hnsw
from starmart.llm.components import connected_components, spanning_links
from starmart.llm.storage import stored

SHARDS = 6
SHARD_ROWS = 100_000  # vectors of a shard at most, on average
BEAM = 32
AUDITED = 16  # queries of a batch compared with the whole shard; more while none of them has a partner
RECALL = 0.99
COMPARED = 1 << 23  # cosines held at once where a query is compared with the whole shard
SLACK = 1e-4  # single-precision error of a cosine, before the check in double precision


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row: the vectors of a shard with their ids and copies, and their graph."""
    rows = rows.sort_values("draw", kind="stable")
    vectors = np.stack(rows["vector"].to_numpy())
    layers = hnsw.build(unit_vectors(vectors).astype(np.float32))
    members = (rows["first_id"].to_numpy(), rows["copies"].to_numpy(), vectors)
    return pd.DataFrame({"shard": rows["shard"].iloc[:1], "members": [pickle.dumps(members, protocol=5)],
                         "graph": [pickle.dumps(layers, protocol=5)]})


def misses_partners(vectors: np.ndarray, queries: np.ndarray, count: np.ndarray, least: float, own: int) -> bool:
    """Whether a search that found ``count`` partners for each query falls short on some that are audited.

    ``own`` is 1 if the queries are among the vectors, so that each finds itself, else 0.
    """
    step = -(-len(queries) // AUDITED)
    while len(queries):
        truth = (queries[::step] @ vectors.T >= least + SLACK).sum(axis=1) - own
        if truth.any() or step == 1:
            return (count[::step] - own).sum() < RECALL * truth.sum()
        step = -(-step // 4)
    return False


def partners(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray,
             least: float, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Query and node of each pair at or above ``least``, and slightly below, for one batch of queries."""
    base = beam = BEAM
    found = []
    entry = hnsw.descend(vectors, layers[:-1], queries)
    count, todo = np.zeros(len(queries), dtype=np.int64), np.arange(len(queries))
    beamed = np.ones(len(queries), dtype=bool)
    while len(todo):
        if beam > BEAM and 8 * beam > len(vectors):  # partners fill much of the shard: comparing all takes less than so wide a beam
            step = max(1, COMPARED // len(vectors))
            for k in range(0, len(todo), step):
                query, node = np.nonzero(queries[todo[k:k + step]] @ vectors.T >= least - SLACK)
                found.append((todo[k + query], node))
            beamed[todo], todo = False, todo[:0]
        else:
            ids, sims = hnsw.search_layer(vectors, layers[-1], queries[todo], entry[todo], beam)
            hits = sims >= least - SLACK
            count[todo] = (sims >= least + SLACK).sum(axis=1)
            full = hits[:, -1]
            query, place = np.nonzero(hits & ~full[:, None])
            found.append((todo[query], ids[query, place]))
            todo, beam = todo[full], 2 * beam
        if not len(todo) and misses_partners(vectors, queries[beamed], count[beamed], least, own):
            found, todo, base = [], np.arange(len(queries)), 2 * base
            beam = base
    query, node = (np.concatenate(x) for x in zip(*found))
    return query, node


def _search(least: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows (a, null, n): a has n more partners; rows (a, b, 0): links that connect all partners."""
        for batch in batches:
            for same, members, graph, block in zip(batch["same"], batch["members"], batch["graph"], batch["block"]):
                (ids, copies, vectors), layers = pickle.loads(members), pickle.loads(graph)
                own_ids, own_copies, own = pickle.loads(block)
                vectors, own = unit_vectors(vectors), unit_vectors(own)
                single, own_single = vectors.astype(np.float32), own.astype(np.float32)
                n, own_n = np.zeros(len(ids), dtype=np.int64), np.zeros(len(own_ids), dtype=np.int64)
                links = [(ids[:0], ids[:0])]
                for k in range(0, len(own), hnsw.BATCH):
                    query, node = partners(single, layers, own_single[k:k + hnsw.BATCH], least, int(same))
                    query += k
                    if same:  # each pair is found from both sides, and counts from its first
                        query, node = query[query < node], node[query < node]
                    sure = np.concatenate([
                        np.einsum("if,if->i", own[query[i:i + 100_000]], vectors[node[i:i + 100_000]])
                        for i in range(0, len(query) + 1, 100_000)]) >= least
                    query, node = query[sure], node[sure]
                    np.add.at(own_n, query, copies[node])
                    np.add.at(n, node, own_copies[query])
                    links.append(spanning_links(own_ids[query], ids[node]))
                a, b = spanning_links(*map(np.concatenate, zip(*links)))
                for who, many in ((ids, n), (own_ids, own_n)):
                    yield pd.DataFrame({"a": who[many > 0], "b": None, "n": many[many > 0]}).astype({"b": "Int64"})
                yield pd.DataFrame({"a": a, "b": b, "n": 0}).astype({"b": "Int64"})

    return search


def _linked(index: DataFrame, shards: int, least: float) -> DataFrame:
    """The table of what ``_search`` finds in all pairs of shards."""
    # Of two shards the one searched is the lower if their numbers differ by an even number, so all are searched as often.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")),
                      lambda s: (s == F.col("shard")) | ((s < F.col("shard")) == (F.abs(s - F.col("shard")) % 2 == 0)))
    blocks = index.select(F.explode(others).alias("shard"), F.col("shard").alias("number"), F.col("members").alias("block"))
    pairs = (index.join(blocks, "shard")
             .select((F.col("shard") * shards + F.col("number")).alias("pair"), (F.col("shard") == F.col("number")).alias("same"),
                     "members", "graph", "block")
             .repartitionByRange(shards * (shards + 1) // 2, "pair"))  # each pair of shards is a task of its own
    return stored(pairs.select("same", "members", "graph", "block").mapInPandas(_search(least), "a long, b long, n long"), "vector-links")


def near_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of at least ``least``; the component is the
    smallest id that links reach, and its vector is the one kept. A vector that
    is null, zero, or holds a null or non-finite component links with nothing,
    and so does one without an id. All vectors must be of one length. Equal
    vectors are searched once. An empty table gives no rows.
    """
    good = (F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                                     & (F.abs(x) != float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    zero = F.lit(0).cast(embeddings.schema["embedding"].dataType.elementType)
    vector = F.when(good & F.col("vec_id").isNotNull(), F.transform("embedding", lambda x: x + zero))  # -0.0 becomes 0.0
    rows = embeddings.select("vec_id", vector.alias("vector"))
    # Two independent hashes tell vectors apart without moving them.
    prints = [F.xxhash64("vector").alias("print"), F.xxhash64(F.lit(1), "vector").alias("print2")]
    distinct = stored(rows.filter("vector IS NOT NULL").select("*", *prints).groupBy("print", "print2")
                      .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                           F.any_value("vector").alias("vector")), "distinct-vectors")
    shards = max(SHARDS, -(-distinct.count() // SHARD_ROWS))
    draw = F.xxhash64("first_id")
    index = stored(distinct.select("first_id", "copies", "vector", draw.alias("draw"),
                                   F.pmod(draw, F.lit(shards)).alias("shard"))
                   .groupBy("shard").applyInPandas(index_shard, "shard long, members binary, graph binary"), "vector-index")
    found = _linked(index, shards, least)
    component = connected_components(found.filter("b IS NOT NULL"))
    links = found.filter("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    group = (distinct.select("print", "print2", "first_id", "copies").join(links, "first_id", "left")
             .join(component, F.col("first_id") == F.col("node"), "left")
             .select("print", "print2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "first_id").alias("group_id")))
    return (rows.select("vec_id", *[F.when(F.col("vector").isNotNull(), p).alias(name)
                                    for p, name in zip(prints, ("print", "print2"))])
            .join(group, ["print", "print2"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("group_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
