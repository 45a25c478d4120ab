"""Shared handling of document rows: row identity, and results written for reuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chartlake.session import scratch_path


def row_key(id_col: str, text_col: str) -> Column:
    """A never-null key for a document row: its id and a hash of its text.

    Rows that share an id but not a text stay apart, and a null id is a value
    like any other. Rows equal in both get equal results, so they may share
    a key. Keys order by id first, nulls first.
    """
    return F.struct(column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("text_hash"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Later steps then read the stored rows however often they need them, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col(f"`{name.replace('`', '``')}`")


def packed(df: DataFrame, without: set[str]) -> Column:
    """The other columns of a row as one struct, safe from names a step uses itself."""
    others = [column(name) for name in df.columns if name not in without]
    return F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))


def unpacked(df: DataFrame, row: str, new: dict[str, str]) -> list[Column]:
    """The columns of ``df`` from its packed ``row``, those in ``new`` from the columns named there."""
    return [
        F.col(new[name]).alias(name) if name in new else F.col(row).getField(name).alias(name) for name in df.columns
    ]


def schema(fields: list[StructField], more: str) -> StructType:
    """Existing fields followed by those of a DDL text."""
    return StructType([*fields, *StructType.fromDDL(more)])


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: tuple[int, int]) -> tuple[list[str], list[int]]:
    """Texts and labels of a bounded, repeatable sample: up to ``most[0]`` rows labelled 0 and ``most[1]`` labelled 1.

    The sample is drawn from the ids alone, so only its own texts travel. Null
    and other labels, and null texts, are left out.
    """
    known = labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("label")).where("id is not null")
    drawn = [known.where(F.col("label") == label).distinct().orderBy(F.xxhash64("id"), "id").limit(rows) for label, rows in enumerate(most)]
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").select("id", "text", "label").toPandas()  # at most sum(most) ids
    rows = rows.sort_values(["label", "id", "text"], kind="stable").drop_duplicates(["id", "label"])
    return rows["text"].tolist(), rows["label"].tolist()
