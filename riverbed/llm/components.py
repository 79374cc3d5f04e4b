"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.storage import stored


def _relink(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node at the smallest id around it.

    With ``larger_only`` the neighbours with larger ids move; otherwise the node itself and its
    neighbours with smaller ids do.  Neither step ever splits or merges a component.
    """
    if larger_only:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node.

    ``links`` has columns ``a`` and ``b`` (long).  Returns ``id, component_id`` for each node
    that is not itself the smallest of its component; links of a node with itself and links with
    a null end say nothing.  Each round shuffles the links twice and keeps at most one link per
    node pair, and the number of rounds follows the logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = stored(_relink(_relink(links, larger_only=True), larger_only=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = now
