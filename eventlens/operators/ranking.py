"""Top-N per group and the text report built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    ``row_number`` (not ``rank``) gives ties distinct ranks, so ``order``
    must end in a unique tie-breaker. Spark plans the ``<= n`` filter as a
    WindowGroupLimit that trims every group to ``n`` rows on the map side,
    before the shuffle, so a window with millions of candidates ships ``n``.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def ranked_report(ranked: DataFrame, group_col: str, header: Column,
                  line: Column, footer: str) -> DataFrame:
    """One text block per group from already-ranked, bounded rows.

    ``line`` renders one ranked row and must be an expression over the
    struct field names of the row; the rows of a group are at most ``n``
    (the output of ``top_n``), so collecting them per group is bounded.
    """
    rows = ranked.groupBy(group_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("_rows"))
    body = F.array_join(F.transform("_rows", lambda r: r["text"]), "")
    return rows.select(group_col, F.concat(header, body, F.lit(footer)).alias("report"))
