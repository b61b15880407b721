"""Reading the corpus tables and small helpers the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder, in its stored partitions."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``frame`` has it in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def filter_texts(documents: DataFrame, kept: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``kept`` marks, where they lie: nothing is shuffled."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(kept(batch.column(place))))

    return documents.mapInArrow(run, documents.schema)
