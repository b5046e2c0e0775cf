"""A keyed Parquet table stored as hash buckets of its key, upserted one version at a time.

Layout under ``root`` (a folder every executor shares):

- ``v=<version>/__bucket=<b>/``: the rows of bucket ``b`` as of ``version``;
- ``commits/<version>.json``: written last; its manifest names, for every bucket, the
  version folder that holds the bucket's current rows and their bytes, plus the bucket count
  and the table schema.

An upsert reads only the buckets its keys hash to, drops their replaced keys, adds the new
rows and writes those buckets under the new version; untouched buckets stay where they are
and the manifest keeps pointing at them. The work of a batch therefore follows the buckets
it touches, not the size of the table. Once buckets hold more than ``spark.casegrain.bucketBytes``
on average, the next upsert deals the whole table out to more of them; their number at least
doubles, so a growing table is dealt out anew only a logarithmic number of times. A version counts only once its commit exists, so a
run stopped before the commit is redone from the same inputs, and a committed version is
never applied twice.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS_CONF = "spark.casegrain.upsertBuckets"
DEFAULT_BUCKETS = 8
BYTES_CONF = "spark.casegrain.bucketBytes"
DEFAULT_BYTES = 256 << 20
_BUCKET = "__bucket"


class BucketedTable:
    """A table keyed by ``keys`` under ``root``, split into buckets by a hash of ``bucket_by``.

    ``bucket_by`` (default: the keys) names some of the keys; rows that agree on them share a bucket.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int | None = None,
                 bucket_by: list[str] | None = None):
        self.spark, self.root, self.keys = spark, root, list(keys)
        self.bucket_by = list(bucket_by or keys)
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._first_count = buckets or int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))
        self._most_bytes = int(spark.conf.get(BYTES_CONF, str(DEFAULT_BYTES)))

    def _bucket(self, count: int) -> F.Column:
        """The bucket of a row among ``count``."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_by]), F.lit(count))

    # ------------------------------------------------------------------ commit log

    def versions(self) -> list[int]:
        """Committed versions, in order."""
        folder = self._path(os.path.join(self.root, "commits"))
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json"))

    def _manifest(self, version: int) -> dict:
        stream = self._fs.open(self._path(os.path.join(self.root, "commits", f"{version}.json")))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        info = json.loads(text)
        for part in ("buckets", "bytes"):
            info[part] = {int(b): int(v) for b, v in info[part].items()}
        return info

    def _commit(self, version: int, info: dict) -> None:
        temp = self._path(os.path.join(self.root, "commits", f".{version}.tmp"))
        out = self._fs.create(temp, True)
        out.write(bytearray(json.dumps(info).encode()))
        out.close()
        target = self._path(os.path.join(self.root, "commits", f"{version}.json"))
        if self._fs.exists(target):
            self._fs.delete(temp, False)
            return
        self._fs.rename(temp, target)

    def _bucket_path(self, version: int, bucket: int) -> str:
        return os.path.join(self.root, f"v={version}", f"{_BUCKET}={bucket}")

    # ------------------------------------------------------------------ reads

    def _read_buckets(self, located: dict[int, int], schema: T.StructType) -> DataFrame:
        if not located:
            return self.spark.createDataFrame([], schema)
        paths = [self._bucket_path(v, b) for b, v in sorted(located.items())]
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, version: int | None = None, having: DataFrame | None = None) -> DataFrame | None:
        """The table as of ``version`` (default: the last); None if nothing was committed by then.

        With ``having``, a frame of ``bucket_by`` columns, only rows that match it are returned, and
        only their buckets are read.
        """
        done = [v for v in self.versions() if version is None or v <= version]
        if not done:
            return None
        info = self._manifest(done[-1])
        located, schema = info["buckets"], T.StructType.fromJson(json.loads(info["schema"]))
        if having is None:
            return self._read_buckets(located, schema)
        wanted = self._distinct_buckets(having, info["bucket_count"])
        return self._read_buckets({b: located[b] for b in wanted if b in located}, schema) \
            .join(having, self.bucket_by, "left_semi")

    def _distinct_buckets(self, rows: DataFrame, count: int) -> list[int]:
        """The buckets that ``rows`` fall in: at most ``count`` small integers reach the driver."""
        return sorted(r[0] for r in rows.select(self._bucket(count)).distinct().collect())

    # ------------------------------------------------------------------ writes

    def _count_for(self, info: dict) -> int:
        """The bucket count of the next version: doubled until buckets are small enough on average."""
        count, held = info["bucket_count"], sum(info["bytes"].values())
        while held > count * self._most_bytes:
            count *= 2
        return count

    def upsert(self, version: int, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Commit ``version``: drop the keys in ``replaced`` (default: the keys of ``rows``), add ``rows``.

        A version already committed is left as it is. ``rows`` is read more than once.
        """
        done = self.versions()
        if version in done:
            return
        earlier = [v for v in done if v < version]
        info = self._manifest(earlier[-1]) if earlier else {
            "bucket_count": self._first_count, "buckets": {}, "bytes": {}}
        located, size, count = info["buckets"], info["bytes"], self._count_for(info)
        replaced = (rows if replaced is None else replaced).select(*self.keys)
        if count == info["bucket_count"]:
            touched = self._distinct_buckets(
                replaced.select(*self.bucket_by).unionByName(rows.select(*self.bucket_by)), count)
        else:
            touched = sorted(located)
        previous = self._read_buckets({b: located[b] for b in touched if b in located}, rows.schema)
        merged = previous.join(replaced, self.keys, "left_anti").unionByName(rows) \
            .withColumn(_BUCKET, self._bucket(count))
        for b in touched:
            located.pop(b, None)
            size.pop(b, None)
        if touched:
            target = os.path.join(self.root, f"v={version}")
            # Rebalancing splits a bucket that one key fills and joins small ones.
            merged.hint("rebalance", F.col(_BUCKET)).write.mode("overwrite").partitionBy(_BUCKET).parquet(target)
            for status in self._fs.listStatus(self._path(target)):
                name = status.getPath().getName()
                if name.startswith(f"{_BUCKET}="):
                    b = int(name.split("=", 1)[1])
                    located[b] = version
                    size[b] = self._fs.getContentSummary(status.getPath()).getLength()
        self._commit(version, {"version": version, "bucket_count": count, "buckets": located,
                               "bytes": size, "schema": rows.schema.json()})
