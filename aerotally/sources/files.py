"""Landed flight files read as a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_lines(spark: SparkSession, folder: str, *, glob: str | None = None,
                 files_per_trigger: int | None = 1) -> DataFrame:
    """Stream every line of the files landing in ``folder``.

    Lines end at ``\\n`` only, so a carriage return stays in its line as the
    file has it.  ``file_name`` is the file's full path.  With one file per
    trigger each trigger holds whole files, oldest first.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    df = reader.load(folder)
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
