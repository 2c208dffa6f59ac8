"""Materialising intermediate tables.

Intermediate tables are written as Parquet under the cluster's checkpoint
folder and read back: that cuts lineage in iterative jobs, survives the loss
of executors, and gives the optimizer exact sizes for the next joins.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoflow.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    One job computes the table once; ``Dataset.checkpoint`` would compute it
    twice (its eager count, then again to write the checkpoint files). The
    read keeps the written schema, so no footer has to be inferred.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/recoflow-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Tasks that pair rows with a whole table make about so many pairs each.
_TASK_PAIRS = 4_000_000
# A table of more rows is not sent to every task.
_BROADCAST_ROWS = 1_000_000


def pair_with_all(df: DataFrame, others: DataFrame, *order: Column | str) -> DataFrame:
    """Every row of ``df`` with every row of ``others``, both stored tables; ``df`` is dealt out and sorted by ``order``.

    Spark sizes partitions by their bytes, so a few megabytes of rows could leave
    billions of pairs to one task. Here the number of pairs decides.
    """
    n = others.count()
    parts = max(1, math.ceil(df.count() * n / _TASK_PAIRS))
    dealt = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return dealt.crossJoin(F.broadcast(others) if n <= _BROADCAST_ROWS else others)
