"""Near-duplicate groups by 64-bit fingerprints, found with a generalised pigeonhole.

Two fingerprints within distance d differ little in at least one of several
disjoint groups of bits: if group i may differ in t_i bits and the t_i + 1 add
up to d + 1, one group always keeps to its threshold. Correlated bits go into
the same group, so that the groups tell documents apart independently. The
thresholds, which may be unequal (-1 leaves a group out), are chosen by dynamic
programming on the candidates each would yield, counted over all fingerprints.
Fingerprints then probe by the masked bits of their groups, and candidates are
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.rows import column, packed, row_key, stored
from chartlake.operators.graph import connected_components

BITS = 64
#: Fingerprints that share a probe key are compared pair by pair up to this many;
#: larger sets are linked through common neighbours, which takes no pairs.
PAIRS_UP_TO = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote of the bits of all shingle hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = min(shingle, len(words)) - 1
    spans = zip(starts, (ends[last:] - 1).tolist(), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
    votes = sum(
        np.unpackbits(hashes[at : at + 65536].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        for at in range(0, len(hashes), 65536)
    )
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``doc, fingerprint`` (a signed 64-bit integer) for every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py() or b"", shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(row_key(id_col, text_col).alias("id"), column(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long").withColumnRenamed("id", "doc")


def bit_groups(count: int, agreement: np.ndarray) -> list[list[int]]:
    """Split the bits into ``count`` groups of near-equal size, correlated bits together."""
    left, groups = set(range(BITS)), []
    for number in range(count):
        size = len(left) // (count - number)
        start = max(left, key=lambda b: (agreement[b, list(left)].sum(), -b))
        group = [start]
        left.remove(start)
        while len(group) < size:
            best = max(left, key=lambda b: (agreement[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def correlations(distinct: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Over all fingerprints: how strongly bits go together, and how often each is set."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy(np.int64).view(np.uint8), bitorder="little").reshape(-1, BITS)
            bits = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float64)
            total += bits.T @ bits
        a, b = np.indices(total.shape)
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "n": total.ravel()})

    sums = distinct.select("fingerprint").mapInPandas(tally, "a int, b int, n double").groupBy("a", "b").agg(F.sum("n").alias("n"))
    table = np.zeros((BITS + 1, BITS + 1))
    for a, b, n in sums.collect():  # always 65 x 65 rows
        table[a, b] = n
    both = table[:BITS, :BITS] / max(1.0, table[BITS, BITS])
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return np.abs(both - np.outer(share, share)) / np.outer(spread, spread), share


def mask_of(bits: list[int]) -> int:
    """A signed 64-bit integer with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one per group, whose sum of ``t + 1`` is ``distance + 1``.

    ``costs[i][t + 1]`` is the cost of group i at threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for step in range(distance + 2 - used):
                option = (total + cost[step], [*chosen, step - 1])
                if used + step not in grown or option < grown[used + step]:
                    grown[used + step] = option
        best = grown
    return best[distance + 1]


def probe_masks(distinct: DataFrame, distance: int) -> list[int]:
    """The bit masks to probe with: any two fingerprints within ``distance`` agree under one."""
    agreement, share = correlations(distinct)
    plans = [bit_groups(count, agreement) for count in range(2, distance + 3)]
    masks = [mask_of(group) for groups in plans for group in groups]
    keys = F.explode(F.array(*[_probe(i, mask) for i, mask in enumerate(masks)])).alias("probe")
    shared = distinct.select(keys).groupBy("probe").agg(F.count(F.lit(1)).alias("n"))
    pairs = dict(shared.groupBy("probe.mask").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).collect())
    rows = distinct.count()
    odds = 2 * share * (1 - share)
    odds = odds / (1 - odds)
    options, number = [], 0
    for groups in plans:
        costs = []
        for group in groups:
            cost = [0.0]
            for t in range(distance + 1):
                # Pairs that agree are counted; each bit that may differ multiplies them by its odds.
                near = sum(np.prod(odds[list(free)]) for k in range(t + 1) for free in combinations(group, k))
                cost.append(rows * comb(len(group), t) + float(pairs.get(number, 0)) * near)
            costs.append(cost)
            number += 1
        options.append((*thresholds(costs, distance), groups))
    _, chosen, groups = min(options)
    return [
        mask_of(sorted(set(group) - set(free)))
        for group, t in zip(groups, chosen, strict=True) if t >= 0 for free in combinations(group, t)
    ]


def _probe(number: int, mask: int) -> Column:
    return F.struct(F.lit(number).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges ``src, dst`` between fingerprints that connect all within ``distance``.

    Each linked pair is connected, directly or through other links.
    """
    masks = probe_masks(distinct, distance)
    probes = distinct.select("fingerprint", F.explode(F.array(*[_probe(i, mask) for i, mask in enumerate(masks)])).alias("probe"))
    sizes = probes.groupBy("probe").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    candidates = stored(probes.join(sizes, "probe"), "simhash-candidates")
    few = candidates.where(F.col("size") <= PAIRS_UP_TO)
    other = few.select("probe", F.col("fingerprint").alias("other"))
    pairs = few.join(other, "probe").where(
        (F.col("fingerprint") < F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance)
    ).select(F.col("fingerprint").alias("src"), F.col("other").alias("dst"))
    many = candidates.where(F.col("size") > PAIRS_UP_TO).select("fingerprint").distinct()
    return pairs.unionByName(_through_neighbours(many, distance))


def _through_neighbours(many: DataFrame, distance: int) -> DataFrame:
    """Edges among fingerprints in crowded spots, without forming pairs.

    Fingerprints within 2r bits have a common neighbour within r bits of both,
    so each lists its neighbourhood, and those that name the same neighbour
    are linked to the smallest of them. For odd distances one side steps one bit less.
    """
    def within(radius: int) -> DataFrame:
        flips = [mask_of(list(bits)) for k in range(radius + 1) for bits in combinations(range(BITS), k)]
        return many.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour")
        )

    hubs = within(distance // 2).groupBy("neighbour").agg(F.min("fingerprint").alias("hub"))
    return within(distance - distance // 2).join(hubs, "neighbour").where("fingerprint != hub").select(
        F.col("fingerprint").alias("src"), F.col("hub").alias("dst")
    ).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and group rows whose fingerprints link up within ``distance`` bits.

    Words stand between ASCII white space, with A-Z in lower case; a text
    shorter than ``shingle`` words is one shingle, and a null or empty text has
    the fingerprint 0, grouped like any other.

    Returns ``doc`` (the row's key: id and text hash), ``fingerprint`` (signed),
    ``component`` (the smallest key in the group; its id is null only if a row
    of the group has no id).
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc").alias("smallest")), "distinct-fingerprints")
    labels = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = labelled.groupBy("label").agg(F.min("smallest").alias("component"))
    return marked.join(labelled.join(smallest, "label").select("fingerprint", "component"), "fingerprint")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row, the smallest by id, left of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle, distance, id_col, text_col)
    first = groups.select(F.col("component").alias("doc")).distinct()
    keyed = docs.select(row_key(id_col, text_col).alias("doc"), packed(docs, set()).alias("row"))
    # Rows equal in id and text share a key; one of them stays.
    copy = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    kept = keyed.join(first, "doc", "left_semi").withColumn("copy", copy).where("copy = 1")
    return kept.select(*[F.col("row").getField(name).alias(name) for name in docs.columns])
