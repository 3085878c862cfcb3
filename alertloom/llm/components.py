"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertloom.session import cut_lineage


PARTS = 64  # tasks that may share the links of one id


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each row of ``links`` with the smallest of its ``id`` and all that this id links to.

    The links of an id are dealt over parts by their other end. Only each
    part's minimum meets at the id, and the result returns to the parts that exist.
    """
    links = links.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(PARTS)).cast("int"))
    parts = links.groupBy("id", "part").agg(F.min("other").alias("least"))
    least = parts.groupBy("id").agg(F.min("least").alias("least"), F.collect_list("part").alias("parts"))
    least = least.select("id", F.explode("parts").alias("part"), F.least("id", "least").alias("least"))
    return links.join(least, ["id", "part"]).select("id", "other", "least")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "id"))
    return _to_smallest(both).where("other > id").select(F.col("other").alias("id"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links lead from an id to a smaller one; all that an id leads to, and itself, then lead to the smallest."""
    rows = _to_smallest(links)
    return rows.select(F.explode(F.array("id", "other")).alias("id"), F.col("least").alias("other"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every id in ``links`` (``id``, ``other``) but the smallest of each component.

    Alternates the large-star and small-star steps until the links no longer
    change. Both only need a minimum per id, and an id with very many links
    is split over tasks for it. Each round is
    written to the checkpoint folder, so a lost executor repeats one round.
    """
    links = links.where("id <> other").select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other"))
    links, before = cut_lineage(links.distinct()), None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if seen == before:
            return links.withColumnRenamed("other", "component")
        step = _small_star(_large_star(links)).where("id <> other")
        links, before = cut_lineage(step.distinct()), seen
