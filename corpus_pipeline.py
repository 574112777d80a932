"""From raw documents to training sequences, one table at a time.

Every stage takes what the one before it kept and returns the columns of
``documents``; the last one returns the pieces of the packed sequences. A stage's
result is written before the next one starts, so a run can be followed and
resumed by its tables, and the scratch tables of the stage before can go.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.decontamination import without_benchmark
from payvista.llm.near_duplicates import near_duplicates
from payvista.llm.packing import packed
from payvista.llm.repeated_passages import without_repeats
from payvista.llm.staging import made, release, small, staged, texts
from payvista.llm.toxicity import toxicity, train_outside_test
from payvista.session import scratch_path


_scratch: list[str] = []  # tables behind the result of the latest stage


def _stage(run: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first deletes the scratch tables of the one before, whose result has been written."""
    @wraps(run)
    def stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        release(spark, _scratch)
        before = set(made())
        out = run(spark, docs, root)
        _scratch[:] = [t for t in made() if t not in before]
        return out
    return stage


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the toxicity classifier doesn't reject."""
    model = train_outside_test(docs, texts(spark, root, "labels"))
    rows = docs.select(F.struct("*").alias("document"), "text")  # the scores can't clash with columns of the documents
    return toxicity(rows, model).where("predicted = 0").select("document.*")


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-identical ones."""
    dropped = staged(near_duplicates(docs).where("NOT kept").select("doc_id"), "duplicates")
    return docs.join(small(dropped), "doc_id", "left_anti").select(*docs.columns)


@_stage
def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier text holds."""
    return without_repeats(docs)


@_stage
def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return without_benchmark(docs, texts(spark, root, "benchmark"))


@_stage
def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the texts into training sequences, related ones together."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark items", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = texts(spark, root)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
