"""Content-addressed storage for dataset versions. Identical content is stored only once."""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from holdfast.functions.columns import named
from holdfast.sources import files

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class StoredDataset:
    """Metadata for a stored dataset. For duplicate content, ``same_as`` names the dataset that first stored it."""

    name: str
    digest: str
    num_rows: int
    same_as: str | None


def fingerprint(df: DataFrame) -> tuple[str, int]:
    """Return a digest of the DataFrame's schema and rows, along with its row count.

    Row hashes are summed, so the digest ignores row order and partitioning but reflects duplicates, and only
    one partial sum per task is shuffled. It detects accidental changes but is not cryptographically secure.
    """
    hash_inputs = [col for field in df.schema for col in _null_safe_hash_inputs(field)]
    hash_sums = [
        F.sum(xxhash64(lit(salt), *hash_inputs).cast("decimal(38,0)"))
        for salt in range(2)
    ]
    totals = tuple(df.agg(count("*"), *hash_sums).first())
    return hashlib.sha256(f"{df.dtypes}{totals}".encode()).hexdigest(), totals[0]


def _null_safe_hash_inputs(field: StructField) -> tuple[Column, Column]:
    """Return hash inputs that encode nulls explicitly, because Spark's hash skips them at any nesting level."""
    col = named(field.name)
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return col.isNull(), to_json(col, _LOSSLESS_JSON_OPTIONS) if is_nested else col


@dataclass(frozen=True)
class VersionStore:
    """A store with one immutable Parquet directory per digest and a metadata record for each stored dataset."""

    spark: SparkSession
    root: str

    def store(self, name: str, df: DataFrame) -> StoredDataset:
        digest, num_rows = fingerprint(df)
        is_duplicate = files.exists(self.spark, self._folder(digest))
        if not is_duplicate:
            with files.publishing(self.spark, self._folder(digest)) as temp_path:
                df.write.parquet(temp_path)
                files.write_json(
                    self.spark,
                    f"{temp_path}/_manifest.json",
                    {"name": name, "schema": df.schema.jsonValue()},
                )
        metadata = StoredDataset(
            name,
            digest,
            num_rows,
            self._manifest(digest)["name"] if is_duplicate else None,
        )
        metadata_path = f"{self.root}/datasets/{digest}-{quote(name, safe='')}.json"
        if not files.exists(self.spark, metadata_path):
            files.publish_json(self.spark, metadata_path, asdict(metadata))
        return metadata

    def restore(self, digest: str, verify: bool = True) -> DataFrame:
        """Read the dataset version with the given digest. Verifying the digest requires a full scan."""
        schema = StructType.fromJson(self._manifest(digest)["schema"])
        df = self.spark.read.schema(schema).parquet(self._folder(digest))
        if verify and fingerprint(df)[0] != digest:
            raise ValueError(
                f"the stored version {digest} no longer matches its digest"
            )
        return df

    def _folder(self, digest: str) -> str:
        return f"{self.root}/content/{digest}"

    def _manifest(self, digest: str) -> dict:
        if not files.exists(self.spark, self._folder(digest)):
            raise LookupError(f"no dataset version has the digest {digest}")
        return files.read_json(self.spark, f"{self._folder(digest)}/_manifest.json")
