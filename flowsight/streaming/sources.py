"""Flow records read as a stream, with the row-level part of the cleaning pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.plans.clean import standardise
from flowsight.sources.flows import conform


def read_flow_stream(spark: SparkSession, path: str, split: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet flow files at ``path`` (a folder, a file or a glob), tagged with ``split``.

    Files in sub-folders count too (each delivery may land in its own folder).
    The schema is taken from the files once; every micro-batch then applies the same
    name normalisation, casts and value-level cleaning as the batch cleaning pass.
    Row flags that compare a row with other rows (duplicates, overlap between splits)
    are not part of a stream; streams deduplicate by key instead.
    """
    batch = spark.read.option("recursiveFileLookup", True).parquet(path)
    reader = spark.readStream.schema(batch.schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _as_folder(path, batch.inputFiles())
    if name:
        reader = reader.option("pathGlobFilter", name)
    raw = reader.parquet(folder)
    return standardise(conform(raw, path).withColumn("split", F.lit(split)))


def _as_folder(path: str, files: list[str]) -> tuple[str, str | None]:
    """A file stream watches folders: a path naming one file becomes (its folder, its name)."""
    p = path.rstrip("/")
    name = p.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name) and "*" not in name:
        return p.rsplit("/", 1)[0] or "/", name
    return path, None
