"""Units of work of bounded size for comparing the members of groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.session import materialize


def comparison_units(members: DataFrame, block: int, unit_size: int, size: Column | None = None) -> DataFrame:
    """Spread groups over units so that each two members of a group meet.

    ``members`` has ``group`` and ``node`` (both long) and maybe more columns.
    ``size`` is what a member adds to blocks and units; without it, each counts one.
    Groups with one member are dropped. One larger than ``block`` is cut into
    blocks; a member gets one row for each block that its own is compared with,
    and ``pair`` tells the pairs of blocks apart. ``side`` is the member's own
    block. ``unit`` gathers rows of about ``unit_size``, or more if one pair holds
    more. The result is stored.
    """
    members = members.withColumn("size", F.lit(1) if size is None else size)
    blocks = (members.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
              .select("group", F.ceil(F.col("total") / block).cast("int").alias("blocks")))
    shared = members.join(blocks, "group")
    rows = materialize(
        shared.withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.least("side", "other") * F.lit(1 << 20).cast("long") + F.greatest("side", "other"))
        .drop("other", "blocks"))
    units = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // unit_size))
    return rows.drop("size").withColumn("unit", F.pmod(F.xxhash64("group", "pair"), F.lit(units)))
