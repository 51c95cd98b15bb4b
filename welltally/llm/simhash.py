"""64-bit SimHash fingerprints and an exact Hamming-radius join, in built-in functions only.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi et
al., "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.llm.expressions import index_array

FINGERPRINT_BITS = 64
# The lowest bit and the width of each block.
FINGERPRINT_BLOCKS = tuple(
    (low, high - low) for low, high in pairwise((0, 13, 26, 39, 52, FINGERPRINT_BITS))
)


def compute_simhashes(features: DataFrame, *key: str) -> DataFrame:
    """For each group of rows (``hash``, ``weight``), its ``total`` weight and its ``fingerprint``.

    A bit of the fingerprint is set if more than half of the weight has it set.
    """
    bits = (
        f"shiftleft(bigint(2 * sum(weight * getbit(hash, {bit})) > sum(weight)), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprint = F.expr(" | ".join(bits)).alias("fingerprint")
    return features.groupBy(*key).agg(F.sum("weight").alias("total"), fingerprint)


def build_hamming_index(rows: DataFrame, radius: int) -> DataFrame:
    """``rows`` under each block value that lies near that block of their ``fingerprint``.

    Fingerprints within ``radius`` differ by at most ``radius // len(BLOCKS)`` bits in some block.
    """
    flips = F.array(
        *(
            F.filter(
                index_array(F.lit(1 << width)),
                lambda n: F.bit_count(n) <= radius // len(FINGERPRINT_BLOCKS),
            )
            for _, width in FINGERPRINT_BLOCKS
        )
    )
    # The flips are listed once, not for each row; there are fewer than 2 ** 13 for a block.
    nearby = rows.sparkSession.range(1).select(
        F.posexplode(flips).alias("block", "flips")
    )
    return (
        rows.withColumnRenamed("fingerprint", "indexed")
        .select("*", F.posexplode(_blocks(F.col("indexed"))).alias("block", "value"))
        .join(
            F.broadcast(nearby.select("block", F.explode("flips").alias("flip"))),
            "block",
        )
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
        .drop("flip")
    )


def find_pairs_within_radius(
    probes: DataFrame, index: DataFrame, radius: int, on: list[str]
) -> DataFrame:
    """Each pair of a probe and an indexed row that agree ``on`` these columns and are near, once.

    ``hamming`` is the distance of their fingerprints.
    """
    difference = F.col("fingerprint").bitwiseXOR(F.col("indexed"))
    near = (
        F.bit_count(_extract_block(difference, *block))
        <= radius // len(FINGERPRINT_BLOCKS)
        for block in FINGERPRINT_BLOCKS
    )
    first_near = F.coalesce(
        *(F.when(is_near, number) for number, is_near in enumerate(near))
    )
    return (
        probes.select(
            "*", F.posexplode(_blocks(F.col("fingerprint"))).alias("block", "value")
        )
        .join(index, [*on, "block", "value"])
        .withColumn("hamming", F.bit_count(difference))
        .filter((F.col("hamming") <= radius) & (F.col("block") == first_near))
        .drop("block", "value", "indexed")
    )


def _extract_block(fingerprint: Column, low: int, width: int) -> Column:
    return (
        F.shiftrightunsigned(fingerprint, low).bitwiseAND((1 << width) - 1).cast("int")
    )


def _blocks(fingerprint: Column) -> Column:
    return F.array(
        *(_extract_block(fingerprint, *block) for block in FINGERPRINT_BLOCKS)
    )
