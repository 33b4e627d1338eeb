"""Near-duplicate embeddings through product quantisation.

Unit vectors go to the inverted list of their nearest coarse centroid, where short codes
describe what the centroid leaves over, one code per subspace.  A vector visits every list
whose border lies within ``SLACK`` of it.  There, table look-ups give its distance to each
quantised member; as each member's own quantisation error is known, the look-up never
rules out a true link.  What remains is decided by the exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.components import connected_components, roots, unite
from retail_marts.llm.tables import read_table, stored
from retail_marts.llm.vectors import finite, matrix

COSINE = 0.9
SLACK = 0.15  # how far beyond its own cell a vector looks; recall is measured in the tests
SAMPLE_ROWS = 20_000  # the index is fitted on about so many vectors at most
LIST_ROWS = 1024  # members per coarse list aimed at
LISTS = 64
SUBSPACES = 8
CODES = 256
SLICE_ROWS = 8192  # members of a list in one task
VISITORS = 1 << 17  # vectors per slice of visitors
SEED = 11


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, a row per point."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``k`` clusters."""
    centres = points[np.random.default_rng(SEED).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.stack([np.bincount(nearest, axis, len(centres)) for axis in points.T], axis=1)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


class Index:
    """Coarse centroids and the codebook of each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = _centres(sample, lists)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        rest = sample - self.coarse[_distances(sample, self.coarse).argmin(1)]
        self.books = [_centres(rest[:, part], CODES) for part in self.parts]

    def probes(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The own list of each vector, and a table of the lists that it visits."""
        far = _distances(units, self.coarse)
        own = far.argmin(1)
        between = np.sqrt(_distances(self.coarse, self.coarse))[own]
        border = (far - far[np.arange(len(units)), own][:, None]) / np.maximum(2 * between, 1e-12)
        border[np.arange(len(units)), own] = 0
        return own, border <= SLACK

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what a centroid leaves over, and the distance to what they stand for."""
        far = [_distances(rest[:, part], book) for part, book in zip(self.parts, self.books)]
        return np.stack([f.argmin(1) for f in far], axis=1), np.sqrt(sum(f.min(1) for f in far))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares in range
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _visits(index: Index):
    @F.arrow_udf("own int, visited array<int>")
    def visits(vectors: pa.Array) -> pa.Array:
        own, visited = index.probes(unit_rows(matrix(pa.chunked_array([vectors]))))
        ends = np.concatenate([[0], np.cumsum(visited.sum(1))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visited)[1], pa.int32()))
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), lists], ["own", "visited"])

    return visits


def _link(index: Index, cosine: float):
    """Per node the number of vectors it links to in one slice of a list, and a forest of its links."""
    reach = np.sqrt(2 - 2 * cosine)

    def run(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        units, node, copies = unit_rows(matrix(table["vector"])), table["node"].to_numpy(), table["copies"].to_numpy()
        centre = index.coarse[table["list"][0].as_py()]
        members, guests = np.flatnonzero(member), np.flatnonzero(~member)
        codes, error = index.encode(units[members] - centre)
        names, name = np.unique(node, return_inverse=True)
        parent, links = np.arange(len(names)), np.zeros(len(names), np.int64)
        for at in range(0, len(guests), 128):
            some = guests[at : at + 128]
            rest = units[some] - centre
            far = np.zeros((len(some), len(members)))
            for part, book, code in zip(index.parts, index.books, codes.T):
                far += _distances(rest[:, part], book)[:, code]
            guest, found = np.nonzero(far <= (reach + error + 1e-9) ** 2)
            guest, found = some[guest], members[found]
            close = np.einsum("ij,ij->i", units[guest], units[found]) >= cosine
            close &= node[guest] != node[found]
            guest, found = guest[close], found[close]
            np.add.at(links, name[guest], copies[found])
            unite(parent, name[guest], name[found])
        used = links > 0
        root = roots(parent, np.arange(len(names)))
        used |= root != np.arange(len(names))
        return pa.table({"node": names[used], "root": names[root[used]], "links": links[used]})

    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and components of vectors whose cosine is ``cosine`` or more.

    ``vectors``: vec_id, embedding (array of numbers).  Returns one row per input row:
    vec_id, n_links (other rows linked directly), component_id (smallest vec_id reachable)
    and kept (whether the row is its component's smallest).  Vectors that are null, zero or
    hold null or non-finite components link with nothing, and so do vectors of different
    dimension.  Equal vectors are searched once and counted as often as they occur.
    """
    vectors = vectors.select("vec_id", "embedding")
    usable = finite("embedding") & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    groups = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    known = stored(groups.where("node is not null").withColumn("dim", F.size("embedding")), "distinct-vectors")
    found = None
    for dim, count in known.groupBy("dim").count().collect():  # a search for each dimension in use
        part = _search(known.where(F.col("dim") == dim), count, cosine)
        found = part if found is None else found.union(part)
    if found is None:
        links = known.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("component_id"))
    else:
        found = stored(found, "vector-links")
        labels = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        links = counts.join(labels.select("node", F.col("component").alias("component_id")), "node", "full")
    groups = known.join(links, "node", "left").select(
        F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    same = vectors["embedding"] == groups["_embedding"]
    return vectors.join(groups, same & usable, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _search(known: DataFrame, count: int, cosine: float) -> DataFrame:
    draw = F.pmod(F.xxhash64("node", F.lit(SEED)), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / count) * (1 << 30))
    sample = known.where(draw).select("embedding").toArrow()
    if not len(sample):
        sample = known.select("embedding").limit(1).toArrow()
    index = Index(unit_rows(matrix(sample["embedding"])), min(LISTS, 1 + count // LIST_ROWS))
    placed = known.select("node", "copies", F.col("embedding").alias("vector"), _visits(index)("embedding").alias("v"))
    placed = stored(placed.select("node", "copies", "vector", "v.own", "v.visited"), "placed-vectors")
    # A list of very many members is spread over slices; its visitors go to all of them.
    sizes = dict(placed.groupBy("own").count().collect())
    slices = F.element_at(F.array(*(F.lit(1 + sizes.get(i, 0) // SLICE_ROWS) for i in range(len(index.coarse)))), F.col("list") + 1)
    crowds = 1 + count // VISITORS
    hashed = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    members = placed.withColumn("list", F.col("own")).select(
        "list", hashed(slices).alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))).alias("crowd"),
        "node", "copies", "vector", F.lit(True).alias("member"),
    )
    guests = placed.withColumn("list", F.explode("visited")).select(
        "list", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), hashed(F.lit(crowds)).alias("crowd"),
        "node", "copies", "vector", F.lit(False).alias("member"),
    )
    rows = members.union(guests)
    return rows.groupBy("list", "slice", "crowd").applyInArrow(_link(index, cosine), "node long, root long, links long")


def dedup_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, whatever their labels."""
    return near_vectors(read_table(spark, folder, "embeddings"))
