"""Link near-duplicate embeddings with a robust-pruned proximity graph.

Every vector belongs to the region of its nearest centre; a region too large for
one task is cut into slices. A graph is built on every slice, with edges pruned to
point in different directions. A vector looks for its neighbours in all slices of
every region that can hold one, so large groups stay whole however many regions
they cover: a greedy search from the medoid leads to the closest vectors, and then
expands over everything within range. Only cosines computed in double precision
from the vectors themselves make a link. Finally the share of links found is
measured against exhaustive comparison for some vectors; if it is too low, the
search is repeated with a wider beam, and in the end without the graph, comparing
a vector with all others in these regions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import materialize

# Vectors from which the regions are learnt, at most; regions learnt, and slices used, hold about so many.
SAMPLE_ROWS = 20_000
SLICE_ROWS = 2_000
AUDITED = 200
DEGREE = 24
FAR_EDGES = 4
CANDIDATES = 64
SPREAD = 1.2
BEAM = 32
# The search passes through vectors up to this many times as far away as it reports.
REACH = 3.0


@dataclass(frozen=True)
class Graph:
    """A proximity graph over unit vectors: ``edges`` lists each one's neighbours."""

    vectors: np.ndarray
    edges: list[np.ndarray]
    medoid: int

    def within(self, query: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """Vectors with a cosine of ``threshold`` or more to ``query``."""
        vectors, edges = self.vectors, self.edges
        follow = 1 - REACH * (1 - threshold)
        seen = np.zeros(len(vectors), bool)
        seen[self.medoid] = True
        first = float(vectors[self.medoid] @ query)
        ahead, best, hits = [(-first, self.medoid)], [first], [self.medoid] if first >= threshold else []
        while ahead:
            closeness, node = heappop(ahead)
            # Beyond the beam only vectors in or near the range are followed.
            if len(best) >= beam and -closeness < min(best[0], follow):
                break
            near = edges[node]
            near = near[~seen[near]]
            seen[near] = True
            for other, cosine in zip(near.tolist(), (vectors[near] @ query).tolist(), strict=True):
                if cosine >= threshold:
                    hits.append(other)
                if len(best) < beam:
                    heappush(best, cosine)
                elif cosine > best[0]:
                    heappop(best)
                    heappush(best, cosine)
                elif cosine < follow:
                    continue
                heappush(ahead, (-cosine, other))
        return np.array(hits, np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def pruned_edges(vectors: np.ndarray, degree: int = DEGREE, spread: float = SPREAD) -> list[np.ndarray]:
    """Neighbours of each vector, leaving out those that a closer neighbour leads to."""
    out, n = [], len(vectors)
    size = min(CANDIDATES, n - 1)
    if size < 1:
        return [np.zeros(0, np.int64)] * n
    for start in range(0, n, 512):
        cosine = vectors[start:start + 512] @ vectors.T
        cosine[np.arange(len(cosine)), np.arange(start, start + len(cosine))] = -np.inf
        top = np.argpartition(-cosine, size - 1, axis=1)[:, :size]
        for row, near in enumerate(top):
            near = near[np.argsort(-cosine[row, near], kind="stable")]
            away = 1 - cosine[row, near]
            between = 1 - vectors[near] @ vectors[near].T
            kept, open_ = [], np.ones(len(near), bool)
            while open_.any() and len(kept) < degree:
                k = int(open_.argmax())
                kept.append(k)
                open_ &= spread * between[k] > away
                open_[k] = False
            out.append(near[kept])
    # A few edges to anywhere join groups that are all near each other and far from the rest.
    anywhere = np.random.default_rng(n).integers(n, size=(n, FAR_EDGES))
    out = [np.append(near, far[far != node]) for node, (near, far) in enumerate(zip(out, anywhere, strict=True))]
    # An edge also leads back, so every vector can be reached.
    back: list[list[int]] = [[] for _ in range(n)]
    for node, near in enumerate(out):
        for other in near.tolist():
            back[other].append(node)
    return [np.union1d(near, np.array(extra, np.int64)) for near, extra in zip(out, back, strict=True)]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _learn_regions(classes: DataFrame) -> dict[tuple, np.ndarray]:
    """Region centres for each label and vector length, from a bounded sample."""
    total = classes.count()
    sample = (classes.select("label", "vector", "node").orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS)).toPandas()
    groups: dict[tuple, list] = {}
    for label, vector in zip(sample.label, sample.vector, strict=True):
        groups.setdefault((str(label), len(vector)), []).append(vector)
    centres = {}
    for key, found in groups.items():
        vectors = unit(np.array(found, float))
        expected = len(found) * total / max(len(sample), 1)
        # An average region fills one slice.
        count = int(np.clip(np.ceil(expected / SLICE_ROWS), 1, max(1, len(found) // 8)))
        own = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)]
        for _ in range(6):
            nearest = (vectors @ own.T).argmax(axis=1)
            sums = np.zeros_like(own)
            np.add.at(sums, nearest, vectors)
            own = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, sums, own)
            own = own / np.maximum(np.sqrt((own * own).sum(axis=1, keepdims=True)), 1e-300)
        centres[key] = own
    return centres


def regions_in_reach(vector: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[int, np.ndarray]:
    """The region of a unit vector, and all regions that can hold one with a cosine of ``threshold`` to it.

    The plane halfway between two centres parts their regions. What lies beyond it
    is at least as far away as the plane.
    """
    cosine = centres @ vector
    home = int(cosine.argmax())
    apart = np.sqrt(((centres - centres[home]) ** 2).sum(axis=1))
    reach = np.sqrt(max(0.0, 1 - threshold * threshold)) if threshold > 0 else 1.0
    return home, np.flatnonzero(cosine[home] - cosine <= reach * apart + 1e-9)


@dataclass(frozen=True)
class Slices:
    """The graphs of all slices, and which slices each vector has to search."""

    graphs: DataFrame
    visits: DataFrame


def _build(classes: DataFrame, threshold: float) -> Slices:
    centres = classes.sparkSession.sparkContext.broadcast(_learn_regions(classes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, reach = [], []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                own = centres.value.get((str(label), len(vector)))
                at, near = (0, np.zeros(1, int)) if own is None else regions_in_reach(unit(np.array([vector]))[0], own, threshold)
                home.append(at)
                reach.append(near)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), pa.array(reach, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "region", "reach"])
    schema = classes.select("*", F.lit(0).alias("region"), F.array(F.lit(0)).alias("reach")).schema
    placed = materialize(classes.mapInArrow(place, schema), "regions")
    area = ["label", "length", "region"]
    slices = placed.groupBy(*area).agg(F.ceil(F.count("*") / SLICE_ROWS).alias("slices"))
    members = (placed.drop("reach").join(slices, area).withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")))
               .select(*area, "slice", "node", "copies", "vector"))

    def build(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        edges = pruned_edges(unit(_matrix(group.column("vector"))))
        return group.append_column("near", pa.array([nodes[e] for e in edges], pa.list_(pa.int64())))
    schema = members.withColumn("near", F.lit(None).cast("array<long>")).schema
    graphs = materialize(members.groupBy(*area, "slice").applyInArrow(build, schema), "graphs")
    visits = (placed.withColumn("region", F.explode("reach")).join(slices, area)
              .select(*area, F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), "node", "copies", "vector"))
    return Slices(graphs, visits)


def _search(slices: Slices, threshold: float, beam: int | None) -> DataFrame:
    """For every distinct vector: copies of its neighbours, and a link that keeps groups together.

    Without a ``beam``, vectors are compared with whole slices.
    """
    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by([("member", "descending"), ("node", "ascending")])
        nodes, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        inside = int(np.count_nonzero(group.column("member").to_numpy()))
        vectors = unit(_matrix(group.column("vector")))
        own = nodes[:inside]
        if beam:
            edges = [np.searchsorted(own, np.array(near, np.int64)) for near in group.column("near").slice(0, inside).to_pylist()]
            graph = Graph(vectors[:inside], edges, int((vectors[:inside] @ vectors[:inside].mean(axis=0)).argmax()))
        found = np.zeros(len(nodes), np.int64)
        together = np.arange(len(nodes))
        for i in range(inside, len(nodes)):
            hits = graph.within(vectors[i], threshold, beam) if beam else np.flatnonzero(vectors[:inside] @ vectors[i] >= threshold)
            hits = hits[own[hits] != nodes[i]]
            if len(hits):
                found[i] = copies[hits].sum()
                linked = np.unique(together[np.append(hits, i)])
                if len(linked) > 1:
                    together[np.isin(together, linked)] = linked[0]
        told = (np.arange(len(nodes)) >= inside) | (nodes[together] != nodes)
        return pa.table({"node": nodes[told], "found": found[told], "other": nodes[together][told]})
    key = ["label", "length", "region", "slice"]
    present = slices.graphs.withColumn("member", F.lit(True))
    visits = slices.visits.withColumns({"near": F.lit(None).cast("array<long>"), "member": F.lit(False)})
    return materialize(present.unionByName(visits).groupBy(*key).applyInArrow(search, "node long, found long, other long"), "neighbours")


def audit(classes: DataFrame, found: DataFrame, threshold: float, queries: int = AUDITED) -> float:
    """The share of all true links of some vectors that the search has found."""
    asked = classes.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(queries).collect()
    if not asked:
        return 1.0
    shared = classes.sparkSession.sparkContext.broadcast([(r.label, r.node, unit(np.array([r.vector]))[0]) for r in asked])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys((node for _, node, _ in shared.value), 0)
        for batch in batches:
            labels, nodes, copies = (np.array(batch.column(c).to_pylist()) for c in ("label", "node", "copies"))
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for label, node, vector in shared.value:
                same = np.flatnonzero((labels == label) & (nodes != node) & (sizes == len(vector)))
                if len(same):
                    others = unit(_matrix(batch.column("vector").take(pa.array(same))))
                    total[node] += int(copies[same[others @ vector >= threshold]].sum())
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], names=["node", "true"])
    true = classes.mapInArrow(compare, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    got, whole = (true.join(found.groupBy("node").agg(F.sum("found").alias("found")), "node")
                  .agg(F.sum(F.least("found", "true")), F.sum("true")).first())
    return got / whole if whole else 1.0


def near_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 threshold: float = 0.98, recall: float = 0.95) -> DataFrame:
    """Link vectors of the same label whose cosine is ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links reach) and ``kept`` (whether that is its own) for
    each row; other columns are ignored. Vectors that are null, empty or zero, or
    hold a null or non-finite value, are linked with nothing, as are rows without
    label or id and vectors of different lengths. Equal vectors are one point of
    the graph, so many copies cost no more than one.

    The search is approximate. It is repeated with twice the beam, up to twice,
    while an audit finds less than ``recall`` of all links. If that does not help,
    vectors are compared exhaustively with all that can be near them.
    """
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"),
                        F.col(label).alias("label"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    classes = materialize(rows.where("vector is not null").groupBy("label", "vector")
                          .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                          .withColumn("length", F.size("vector")), "distinct-vectors")
    slices = _build(classes, threshold)
    for beam in (BEAM, 2 * BEAM, 4 * BEAM, None):
        found = _search(slices, threshold, beam)
        if beam is None or audit(classes, found, threshold) >= recall:
            break
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    points = (classes.join(found.groupBy("node").agg(F.sum("found").alias("found")), "node")
              .join(groups, F.col("node") == F.col("id"), "left")
              .select("label", "vector", (F.col("found") + F.col("copies") - 1).alias("found"),
                      F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(points, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("found", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
