"""Track similarity by regional chart footprint (exact top-k cosine).

A url's footprint maps each region to its number of distinct chart days
there. For every eligible url the ``k`` most similar other eligible urls
are found exactly.

Urls whose footprints are multiples of each other have the same cosine to
everything, so only distinct directions are compared; a direction carries its
first few urls by name. Directions are hashed into blocks of bounded size, and
each unordered pair of blocks meets in one task, where one matrix product gives
all their cosines, read row-wise for one block and column-wise for the other.
Cosines are rounded to 12 digits before ranking, so that equal ones tie.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.schema import TOP200

_PAIR_SCHEMA = "direction string, similar string, similarity double"


def footprints(rows: DataFrame, min_days: int = 30, chart: str = TOP200) -> DataFrame:
    """``(url, region, days)`` for urls with at least ``min_days`` distinct chart days."""
    base = rows.where(
        (F.col("chart") == chart)
        & F.col("url").isNotNull()
        & F.col("region").isNotNull()
        & F.col("chart_date").isNotNull()
    )
    per_day = base.groupBy("url", "region", "chart_date").agg(F.lit(1).alias("_one"))
    vectors = per_day.groupBy("url", "region").agg(F.count(F.lit(1)).alias("days"))
    eligible = (
        per_day.groupBy("url", "chart_date")
        .agg(F.lit(1).alias("_one"))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("_days"))
        .where(F.col("_days") >= min_days)
        .select("url")
    )
    return vectors.join(eligible, "url", "left_semi")


def _directions(vectors: DataFrame) -> DataFrame:
    """``(url, direction, footprint)``: urls with proportional footprints share a direction, named by its first url.

    Dividing by the largest entry gives equal numbers for proportional counts:
    division rounds equal fractions alike.
    """
    per_url = vectors.groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("region", "days"))).alias("_v"), F.max("days").alias("_most")
    )
    scaled = per_url.select(
        "url",
        F.transform("_v", lambda e: F.struct(e["region"].alias("region"), (e["days"] / F.col("_most")).alias("share"))).alias(
            "footprint"
        ),
    ).checkpoint()
    named = scaled.groupBy("footprint").agg(F.min("url").alias("direction"))
    return scaled.join(named, "footprint").select("url", "direction", "footprint")


def _top_k_rows(sim: np.ndarray, rows: np.ndarray, cols: np.ndarray, k: int) -> pd.DataFrame:
    """Top ``k`` columns of each row by similarity (descending), ties by column name ascending."""
    order = np.argsort(-sim, axis=1, kind="stable")[:, :k]
    rows_idx = np.repeat(np.arange(len(rows)), order.shape[1])
    cols_idx = order.reshape(-1)
    return pd.DataFrame({"direction": rows[rows_idx], "similar": cols[cols_idx], "similarity": sim[rows_idx, cols_idx]})


def _block_top_k(k: int):
    """Top ``k`` per direction within one pair of blocks, both ways from one matrix product."""

    def matrix(side: pd.DataFrame, regions: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        names = pd.Index(sorted(set(side["direction"])))
        m = np.zeros((len(names), len(regions)))
        m[names.get_indexer(side["direction"]), regions.get_indexer(side["region"])] = side["share"].to_numpy()
        return np.asarray(names), m / np.linalg.norm(m, axis=1)[:, None]

    def run(key, pdf):
        left, right = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"direction": [], "similar": [], "similarity": []})
        regions = pd.Index(sorted(set(pdf["region"])))
        (lu, lm), (ru, rm) = matrix(left, regions), matrix(right, regions)
        sim = (lm @ rm.T).round(12)
        out = [_top_k_rows(sim, lu, ru, k)]
        if key[0] != key[1]:
            out.append(_top_k_rows(sim.T, ru, lu, k))
        return pd.concat(out, ignore_index=True)

    return run


def similar_tracks(rows: DataFrame, k: int = 5, min_days: int = 30, block_size: int = 2000, chart: str = TOP200) -> DataFrame:
    """For each eligible url, the ``k`` other eligible urls with the most similar footprint; ties by url."""
    urls = _directions(footprints(rows, min_days, chart)).checkpoint()
    shapes = urls.where(F.col("url") == F.col("direction")).select("direction", F.inline("footprint"))
    blocks = max(1, math.ceil(urls.where(F.col("url") == F.col("direction")).count() / block_size))
    with_block = shapes.withColumn("_b", F.pmod(F.xxhash64("direction"), F.lit(blocks)).cast("int"))
    # Each unordered pair of blocks (i <= j) meets once: a direction of block b is the
    # left side of pairs (b, j >= b) and the right side of pairs (i <= b, b).
    later = F.explode(F.sequence(F.col("_b"), F.lit(blocks - 1)))
    earlier = F.explode(F.sequence(F.lit(0), F.col("_b")))
    cols = ("direction", "region", "share")
    left = with_block.select(*cols, F.col("_b").alias("lb"), later.alias("rb"), F.lit(0).alias("side"))
    right = with_block.select(*cols, earlier.alias("lb"), F.col("_b").alias("rb"), F.lit(1).alias("side"))
    pairs = left.unionByName(right).groupBy("lb", "rb").applyInPandas(_block_top_k(k + 1), _PAIR_SCHEMA)

    # A url among the first k + 1 of a direction lies in one of its first k + 1 directions
    # (itself included) and is one of the first k + 1 urls there.
    def first(df: DataFrame, group: str, *order) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(group).orderBy(*order))
        return df.withColumn("_p", position).where(F.col("_p") <= k + 1).drop("_p")

    near = first(pairs, "direction", F.desc("similarity"), F.asc("similar"))
    leading = first(urls.select(F.col("direction").alias("similar"), F.col("url").alias("similar_url")), "similar", F.asc("similar_url"))
    best = first(near.join(leading, "similar"), "direction", F.desc("similarity"), F.asc("similar_url"))
    ranked = best.groupBy("direction").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("_s"), "similar_url"))).alias("_best")
    )
    others = F.slice(F.filter("_best", lambda e: e["similar_url"] != F.col("url")), 1, k)
    return urls.select("url", "direction").join(ranked, "direction").select("url", F.posexplode(others).alias("_i", "_e")).select(
        "url", F.col("_e.similar_url").alias("similar_url"), (-F.col("_e._s")).alias("similarity"), (F.col("_i") + 1).alias("position")
    )
