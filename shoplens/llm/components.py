"""Connected components of a graph given as a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every vertex in ``links`` with columns ``a`` and ``b``.

    In each round every vertex joins its smallest neighbour, if that is smaller than itself, and links inside a joined
    group vanish. All steps are joins and groupings, so a component may be as large as the table.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("up"))
        for _ in range(2):  # take the parent's parent
            above = parent.select(F.col("id").alias("up"), F.col("up").alias("top"))
            parent = parent.join(above, "up").select("id", F.col("top").alias("up"))
        parent = stored(parent, "parents")
        start, end = parent.toDF("a", "new_a"), parent.toDF("b", "new_b")
        links = stored(links.join(start, "a").join(end, "b").where("new_a <> new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        if found is None:
            found = parent.select("id", F.col("up").alias("component"))
        else:
            step = parent.toDF("component", "up")
            found = stored(found.join(step, "component", "left").select("id", F.coalesce("up", "component").alias("component")), "components")
    return found if found is not None else links.toDF("id", "component")
