"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import cut_lineage


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each end of a link, the smallest node that links lead to: columns `node` and `root`.

    Links count in both directions; those with a null end are ignored.  Each
    round passes the smallest known node on to the neighbours and then jumps to
    that node's own, so a chain settles in rounds that grow with the logarithm
    of its length.  Nothing but a count of changes reaches the driver.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    both = cut_lineage(pairs.union(pairs.select("b", "a")))
    roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                        .select("node", F.least("node", "near").alias("root")))
    while True:
        near = (
            both.join(roots, both["b"] == roots["node"])
            .groupBy(both["a"].alias("node"))
            .agg(F.min("root").alias("near"))
        )
        passed = roots.join(near, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("to"))
        beyond = roots.select(F.col("node").alias("to"), F.col("root").alias("beyond"))
        stepped = cut_lineage(passed.join(beyond, "to").select("node", "was", F.least("to", "beyond").alias("root")))
        changed = stepped.where("root < was").limit(1).count()
        roots = stepped.select("node", "root")
        if not changed:
            return roots
