"""Reading corpus tables, and tables that a job keeps for its own later steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.config import run_dir
from logweave.sources.tables import table_path


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as it is stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from stored rows: nothing is computed twice, and a lost
    executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_key(text_column: str) -> Column:
    """SHA-256 of a text, which stands for it in joins; a NULL text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256))


def id_remainder(id_column: str, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``: a split that never changes."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus


def bounded_sample(df: DataFrame, id_column: str, rows: int, *more: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of their id.

    If ids may be NULL, other columns must take part in the hash: ``more``.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(_chosen(F.lit(share), id_column, *more))


def _chosen(share: Column, *columns: str) -> Column:
    """True for this share of rows, by a hash of the columns, however small the share is."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1) < F.lit(2.0 ** 63) * share


def sample_of_each(df: DataFrame, label_column: str, id_column: str, rows: int) -> tuple[DataFrame, dict]:
    """About ``rows`` rows of each label, or all if it has fewer, and the share taken of each label.

    So a rare label keeps its rows, however many others there are.  Rows without a label are left out.
    """
    counts = df.where(F.col(label_column).isNotNull()).groupBy(label_column).count().collect()
    shares = {label: min(1.0, rows / n) for label, n in counts}
    part = {label: share for label, share in shares.items() if share < 1}
    share = F.lit(1.0)
    if part:
        share = F.coalesce(F.create_map(*(F.lit(x) for pair in part.items() for x in pair))[F.col(label_column)], share)
    return df.where(F.col(label_column).isNotNull() & _chosen(share, id_column)), shares
