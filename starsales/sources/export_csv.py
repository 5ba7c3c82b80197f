"""Reading delivered CSV export files.

Export files are UTF-8 CSV with a header line and usually a byte-order mark.
Columns are picked by header name, each file by its own header, so the column
order may differ from file to file and extra columns are ignored.  Fields
holding commas, quotes or line breaks are quoted with inner quotes doubled; an
empty field is NULL.  Every value is kept as text: typing happens in
``conform_sales_export``, where bad values become NULL and ``check_domains``
reports them.

Spark's CSV reader takes the header of one file and applies it by position to
all files.  So each file's first line is looked at beforehand, files with the
same header are read together, and the groups are put together by name.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsales.schema import EXPORT_HEADERS

# Optional delivery columns a landing process may add to each file.  When a
# file lacks them, the file's own path and modification time stand in.
DELIVERY_HEADERS = {"Source File": "source_file", "Line No": "line_no",
                    "Exported At": "exported_at"}

#: Files whose headers are looked at at the same time.
LOOKS_AT_ONCE = 32

_BOM = "\ufeff"
# Characters of a file name that a path pattern would take for more than themselves.
_GLOB = re.compile(r"[\[\]{}*?\\]")


def _header_of(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a file's first line; only the start of the file is read."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(file)
    stream = place.getFileSystem(spark._jsc.hadoopConfiguration()).open(place)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    names = next(csv.reader([(line or "").removeprefix(_BOM)]), [])
    return tuple(name.strip() for name in names)


def _layouts(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header; every header must name all business columns."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path").collect())
    found = defaultdict(list)
    files = sorted(file for (file,) in files)
    # Each look waits for the storage, not for the processor.
    with ThreadPoolExecutor(LOOKS_AT_ONCE) as looks:
        headers = list(looks.map(lambda file: _header_of(spark, file), files))
    for file, header in zip(files, headers):
        if missing := [name for name in EXPORT_HEADERS if name not in header]:
            raise ValueError(f"export file {file} lacks the headers {missing}")
        found[header].append(_GLOB.sub(r"\\\g<0>", file))
    return found


def _read_layout(spark: SparkSession, header: tuple[str, ...], files: list[str],
                 multi_line: bool, delivery: bool) -> DataFrame:
    """The rows of files that share a header, first line excluded."""
    # Names may repeat among the extra columns, so columns are told by place.
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
    # multiLine keeps quoted line breaks inside one field; each file is then
    # read by a single task, so parallelism comes from the number of files
    # (one per delivery).
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", multi_line)
            .option("escape", '"').option("encoding", "UTF-8").option("mode", "PERMISSIVE").csv(files))

    def column(name: str) -> Column:
        return F.col(f"_c{header.index(name)}") if name in header else F.lit(None).cast("string")

    business = [column(name).alias(alias) for name, alias in EXPORT_HEADERS.items()]
    if not delivery:
        return rows.select(*business)
    file = F.col("_metadata.file_path")
    number = column("Line No").cast("bigint")
    if "Line No" not in header and multi_line:
        in_file = Window.partitionBy(file).orderBy(F.monotonically_increasing_id())
        number = (F.row_number().over(in_file) + 1).cast("bigint")
    return rows.select(
        *business, F.coalesce(column("Source File"), file).alias("source_file"), number.alias("line_no"),
        F.coalesce(column("Exported At").cast("timestamp"), F.col("_metadata.file_modification_time")).alias("exported_at"))


def _read_all(spark: SparkSession, path: str | list[str], multi_line: bool, delivery: bool) -> DataFrame:
    layouts = _layouts(spark, path) or {tuple(EXPORT_HEADERS): []}
    return reduce(DataFrame.unionByName, (
        _read_layout(spark, header, files, multi_line, delivery) for header, files in layouts.items()))


def read_sales_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True) -> DataFrame:
    """The 21 business columns of every data line, as text, by header name."""
    return _read_all(spark, path, multi_line, delivery=False)


def read_delivered_csv(spark: SparkSession, path: str | list[str],
                       multi_line: bool = True) -> DataFrame:
    """Business columns plus delivery columns, in the delivered export layout.

    ``source_file``, ``line_no`` and ``exported_at`` come from the files'
    delivery columns when present; otherwise from the file's path and
    modification time, and ``line_no`` is the record's number within its file
    (the header is 1).  Record numbers need each file read whole by one task,
    which ``multi_line`` ensures; without it they are left NULL.
    """
    return _read_all(spark, path, multi_line, delivery=True)
