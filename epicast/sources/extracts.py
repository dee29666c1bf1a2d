"""Reading yearly extracts whose files drift.

National extracts arrive as one or more Parquet files per disease and year.
Writers drift: the place key is sometimes stored as an integer, extra
columns appear, a file may lack the key or be unreadable. ``read_extracts``
reads every file group under its own schema, casts the key to text, aligns
columns on the declared schema and unions the groups by name, so no valid
file is dropped because its types differ from the others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicast.sources.schemas import NOTIFICATION_SCHEMA


def list_parquet_files(spark: SparkSession, path: str) -> list[str]:
    """All ``.parquet`` files under ``path`` (a file or a folder, recursively)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    if fs.getFileStatus(hpath).isFile():
        return [path]
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            found.append(p.toString())
    return sorted(found)


# Footers are read concurrently: a year of a national extract can be
# thousands of part files, and each footer read is a round trip to storage.
FOOTER_READERS = 32


def _file_schema(spark: SparkSession, file: str) -> T.StructType:
    return spark.read.parquet(file).schema


def _file_schemas(spark: SparkSession, files: list[str]) -> list[T.StructType | Exception]:
    """Schema of every file (or the error reading it), in file order."""

    def one(f: str) -> T.StructType | Exception:
        try:
            return _file_schema(spark, f)
        except Exception as ex:
            return ex

    if len(files) <= 1:
        return [one(f) for f in files]
    with ThreadPoolExecutor(max_workers=min(FOOTER_READERS, len(files))) as pool:
        return list(pool.map(one, files))


def _folder_values(file: str) -> dict[str, str]:
    """Values that the folders of a partitioned table give, such as ``year=2021``."""
    return {unquote(n): unquote(v) for n, v in re.findall(r"/([^/=]+)=([^/]*)(?=/)", file)}


def read_extracts(
    spark: SparkSession,
    source: str,
    disease: str | None = None,
    years: list[int] | None = None,
    schema: T.StructType = NOTIFICATION_SCHEMA,
    key: str = "location",
    tolerant: bool = False,
) -> DataFrame:
    """Rows of the chosen disease and file years under a declared schema.

    Files are grouped by the schema of their declared columns and each group
    is read with that schema; the key is cast to text and every declared
    column is cast to its declared type. A missing declared column reads as
    null, extra columns are dropped, and the result has exactly the declared
    columns in declared order.

    Columns may also come from folders named ``disease=.../year=...``; files
    in folders of other diseases or years are not opened.

    By default an unreadable file raises. With ``tolerant=True`` unreadable
    files and files without the key column are skipped. A listed year with
    no rows adds nothing; no files at all give an empty typed frame.
    """
    wanted = {"disease": None if disease is None else {disease}, "year": None if years is None else {str(int(y)) for y in years}}

    def chosen(file: str) -> bool:
        return all(wanted.get(n) is None or v in wanted[n] for n, v in _folder_values(file).items())

    files = [f for f in list_parquet_files(spark, source) if chosen(f)]
    groups: dict[tuple, list[str]] = defaultdict(list)
    for f, fs in zip(files, _file_schemas(spark, files)):
        if isinstance(fs, Exception):
            if tolerant:
                continue
            raise fs
        names = set(fs.fieldNames())
        if key not in names and tolerant:
            continue
        folders = _folder_values(f)
        present = tuple(
            (fld.name, fld.dataType.simpleString() if fld.name in folders else fs[fld.name].dataType.simpleString())
            for fld in schema.fields
            if fld.name in names or fld.name in folders
        )
        groups[present].append(f)

    parts: list[DataFrame] = []
    for present, group_files in groups.items():
        types = dict(present)
        read_schema = T.StructType(
            [T.StructField(n, T._parse_datatype_string(t)) for n, t in present]
        )
        reader = spark.read.schema(read_schema)
        if tolerant:
            reader = reader.option("ignoreCorruptFiles", "true")
        if any(_folder_values(f) for f in group_files):
            reader = reader.option("basePath", source)
        df = reader.parquet(*group_files)
        cols = []
        for fld in schema.fields:
            if fld.name in types:
                cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
            else:
                cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        parts.append(df.select(*cols))

    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if disease is not None:
        out = out.where(F.col("disease") == F.lit(disease))
    if years is not None:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    return out
