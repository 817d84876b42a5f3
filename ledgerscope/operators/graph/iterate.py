"""Helpers for iterative graph jobs: reliable checkpoints and a safety cap on rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerscope.sources.storage import fresh_path, written
from ledgerscope.sources.storage import materialize as storage_materialize

# Rounds after which an iterative job stops with an error instead of looping forever.
DEFAULT_MAX_ROUNDS = 10_000


# A frontier of up to so many rows is sent to every executor, a few tens of MB.
FEW_ROWS = 300_000


class RoundCapReached(RuntimeError):
    """An iterative job hit its safety cap before converging."""


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and continue from that table.

    Each round of an iterative job reads only the previous round's table, so plans stay short and a lost
    executor recomputes at most one round. Writing a table computes the round once; a reliable RDD checkpoint
    would compute it twice (once for the action, once more to save it).
    """
    return storage_materialize(df, "round")


def check_round(rounds: int, max_rounds: int, what: str) -> None:
    if rounds > max_rounds:
        raise RoundCapReached(f"{what} did not converge within {max_rounds} rounds")


def materialize_counting(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning how many rows satisfy ``condition``.

    The count is observed while the table is written, so it costs no extra pass over the data.
    """
    observation = Observation()
    spark = df.sparkSession
    path = fresh_path(spark, "round")
    df.observe(observation, F.count_if(condition).alias("n")).write.parquet(path)
    return written(spark, path), int(observation.get["n"])


def few_or_all(frontier: DataFrame, rows: float) -> DataFrame:
    """``frontier``, which has so many ``rows``, ready to be joined with a much larger table of edges.

    Late rounds move little. Their frontiers are broadcast, so that the edges stay where they are instead of being
    shuffled in every round.
    """
    return F.broadcast(frontier) if rows <= FEW_ROWS else frontier
