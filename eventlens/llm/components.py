"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Ids that are the smallest of their
    own component, and ids without a link, are not listed.

    Every round hangs neighbours on the smallest id known near them, first those
    above an id and then those below it, until only stars are left. That takes a
    number of rounds logarithmic in the longest chain. Smallest neighbours are
    found by aggregation, so an id with very many links is no burden for one task.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    state = None
    while True:
        edges = materialize(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = now
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        hung = _tidy(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v")))
        low = hung.groupBy("u").agg(F.min("v").alias("low"))
        edges = _tidy(hung.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("u != v").distinct()
