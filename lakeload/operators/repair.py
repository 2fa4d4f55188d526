"""Repairing a landed text copy so that it holds exactly the source's rows.

The copy is mended file by file.  A file whose lines are all right is left
alone, one that loses lines is written anew without them, and lines that were
lost come in files of their own.  The table goes over to the repaired files only
once all are complete, and the old ones are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import text as tx
from lakeload.session import work_root
from lakeload.sources import catalog, storage
from lakeload.spec import ESCAPED, TableSpec, TextFormat

REPORT = "table_name string, file_path string, kept_lines long, removed_lines long, added_lines long"


def _digest(line: str) -> F.Column:
    return F.unhex(F.md5(F.encode(line, "UTF-8")))


def repair_table(
    spark: SparkSession, source: DataFrame, spec: TableSpec, database: str, root: str, fmt: TextFormat = ESCAPED
) -> DataFrame:
    """Repair the table of files ``spec.name`` in ``database`` by its source rows.

    A line stays if it is the right line of a source row; of several copies the
    one in the last file by name stays.  New files go to a new folder under
    ``root``.  Returns per file its kept and removed lines, and in a row without
    a file the lines added.  If nothing is wrong, nothing is written.

    Lines meet by their 128-bit digests, so only those are shuffled to find
    what is wrong, and texts only for files that are written anew.
    """
    work_root(spark)
    right = source.select(tx.render_line(source.select(*spec.column_names).schema, fmt).alias("line"))
    right = right.withColumn("digest", _digest("line"))
    lines = catalog.file_lines(spark, database, spec.name).withColumn("digest", _digest("line"))
    places = (
        right.select("digest", F.lit(None).cast("string").alias("file"), F.lit(True).alias("right"))
        .unionAll(lines.select("digest", "file", F.lit(False)))
        .groupBy("digest")
        .agg(F.max("file").alias("file"), F.max("right").alias("right"))
        .where("right")
        .select("digest", "file")
        .checkpoint()
    )
    kept = dict(places.groupBy("file").count().collect())
    added = kept.pop(None, 0)
    found = {r["file"]: r for r in lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"), F.min("folder").alias("folder")).collect()}
    losing = [file for file, row in found.items() if row["n"] > kept.get(file, 0)]
    report = [(spec.name, file, kept.get(file, 0), row["n"] - kept.get(file, 0), 0) for file, row in found.items()]
    if losing or added:
        files = {file: row["folder"] for file, row in found.items() if file not in losing}
        target = storage.new_version_path(root)
        shrunk = [file for file in losing if kept.get(file, 0)]
        if shrunk:
            numbers = spark.createDataFrame(list(enumerate(shrunk)), "number int, file string")
            # Copies within one file are one line too.
            staying = lines.join(F.broadcast(numbers), "file").join(places, ["digest", "file"]).dropDuplicates(["digest", "file"])
            staying.select("number", "digest", "line").repartitionByRange("number", "digest").select("number", "line").write.option(
                "compression", fmt.compression
            ).partitionBy("number").text(f"{target}/shrunk")
            files |= {file: f"{target}/shrunk/number={n}" for n, file in enumerate(shrunk)}
        if added:
            lost = right.join(places.where("file is null").select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
            lost.select("line").write.option("compression", fmt.compression).text(f"{target}/added")
            files[f"{target}/added"] = f"{target}/added"
        catalog.table_of_files(spark, database, spec.name, spec.lake_schema(), files, fmt)
    return spark.createDataFrame([*report, (spec.name, None, 0, 0, added)], REPORT)
