"""Keep the model table current as cases and satellite rows arrive in batches.

Layout under the store's root (a shared folder), each an upserted table in hash buckets of ``case_id``:

- ``rows/<table>``: the latest delivered row of every key (``case_id`` plus ordinals);
- ``features``: the feature table.

Applying a batch merges its rows into ``rows``, finds the cases it touches, recomputes the features of
those cases alone, and replaces them in ``features``. Both steps read and write only the buckets that
hold touched cases, however many batches came before. Every table commits a batch once, ``features``
last, so a batch that is applied again changes nothing, and a run stopped halfway goes on where it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casegrain.plans.model_table import (MODEL_SPEC, MODEL_TABLES, assemble_frames, prepare_base,
                                         type_satellite)
from casegrain.sources.bucketed import BucketedTable
from casegrain.sources.tables import KEY, TABLES, nan_as_null


class FeatureStore:
    """A batch-upserted model table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root
        self.features = BucketedTable(spark, os.path.join(root, "features"), [KEY], buckets)
        self.rows = {t: BucketedTable(spark, os.path.join(root, "rows", t), TABLES[t].key_columns, buckets, [KEY])
                     for t in MODEL_TABLES}

    def committed(self) -> list[int]:
        """Batch ids whose versions are complete, in order."""
        return self.features.versions()

    def table(self) -> DataFrame | None:
        """The feature table after the last committed batch (None before any batch)."""
        return self.features.read()

    # ------------------------------------------------------------------ batches

    def apply_batch(self, batch_id: int, batch: dict[str, DataFrame]) -> DataFrame:
        """Merge one batch (table name to delivered rows); returns the new feature table."""
        if batch_id in self.committed():
            return self.table()
        touched = None
        for table, delivered in batch.items():
            # Rows that agree on the key are copies. They are read more than once, so they are kept.
            rows = delivered.dropDuplicates(TABLES[table].key_columns).persist()
            self.rows[table].upsert(batch_id, rows)
            keys = rows.select(KEY).distinct().checkpoint()
            rows.unpersist()
            touched = keys if touched is None else touched.unionByName(keys)
        touched = touched.distinct().checkpoint()
        current = {t: self._latest_rows(t, touched, batch_id) for t in MODEL_TABLES}
        fresh = assemble_frames(prepare_base(current["case_base"]),
                                {t: type_satellite(current[t]) for t in MODEL_TABLES[1:]},
                                "train", MODEL_SPEC)
        self.features.upsert(batch_id, fresh, touched)
        return self.table()

    def _latest_rows(self, table: str, touched: DataFrame, batch_id: int) -> DataFrame:
        """The touched cases' rows of ``table`` as of a batch (NaN as null)."""
        rows = self.rows[table].read(batch_id, touched)
        if rows is None:
            raise ValueError(f"no batch has delivered {table}")
        return nan_as_null(rows)


def apply_batches(spark: SparkSession, root: str, batches: list[dict[str, DataFrame]]) -> DataFrame:
    """Apply batches 1..n in order (committed ones are skipped) and return the table."""
    store = FeatureStore(spark, root)
    out = None
    for batch_id, batch in enumerate(batches, start=1):
        out = store.apply_batch(batch_id, batch)
    return out
