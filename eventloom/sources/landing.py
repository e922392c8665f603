"""The landing bucket: uploaded billing CSV files and analytics ZIP archives.

Objects arrive as (path, content) rows: ``spark.read.format("binaryFile")`` over
the bucket gives exactly that, and so does a stored object listing. Archives are
unpacked and CSV files are read inside tasks with ``mapInArrow``; each task
streams bounded Arrow batches of records, which then flow into the same JVM-side
normalization as the stored export tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom import schemas
from eventloom.sources import unpack

BATCH_ROWS = 8192
BATCH_CHARS = 1 << 21  # a batch of records ends with the one that reaches so much text
BATCH_BYTES = 4 << 20  # of files, and of the records read from them, that a Python worker gets at once

CSV_ROWS = schemas.SUBSCRIPTION_ROWS

ZIP_RECORDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("record_index", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("error", T.StringType()),
])

ZIP_MEMBERS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("member_index", T.LongType()),
    T.StructField("size", T.LongType()),
])


def read_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Objects below ``path`` in storage as (path, modification_time, length, content)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .withColumnRenamed("modificationTime", "modification_time"))


def with_extension(objects: DataFrame, ext: str) -> DataFrame:
    """Objects whose path ends in ``ext``, in any case."""
    return objects.where(F.lower(F.col("path")).endswith(ext))


def _tasks(objects: DataFrame) -> int:
    return max(objects.sparkSession.sparkContext.defaultParallelism, objects.rdd.getNumPartitions())


def _spread(objects: DataFrame) -> DataFrame:
    """Spread objects over tasks before unpacking: one stored partition may hold many files.

    Files are large rows, so Python workers get them in small batches; otherwise their memory
    would grow with the number of files per task.
    """
    objects.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return objects.repartition(_tasks(objects), "path")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple] = []
    chars = 0
    for row in rows:
        buffer.append(row)
        chars += sum(len(value) for value in row if type(value) is str)
        if len(buffer) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*buffer), schema)],
                                             schema=schema)
            buffer, chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*buffer), schema)],
                                         schema=schema)


def _objects(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield path, contents[i].as_py()


_CSV_ARROW = pa.schema([("source_file", pa.string()), ("record_index", pa.int64())]
                       + [(c, pa.string()) for c in schemas.SUBSCRIPTION_DATA_COLUMNS])


def _csv_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for path, content in _objects(batches):
            for index, values in unpack.csv_records(content or b"", schemas.SUBSCRIPTION_DATA_COLUMNS):
                yield (path, index, *values)
    yield from _batches(rows(), _CSV_ARROW)


def parse_csv_objects(objects: DataFrame) -> DataFrame:
    """Billing rows of the given (path, content) objects, each read as headered CSV."""
    return _spread(objects.select("path", "content")).mapInArrow(_csv_task, CSV_ROWS)


def read_subscription_csv(objects: DataFrame) -> DataFrame:
    """Billing rows of every CSV object, columns bound by header name per file."""
    return parse_csv_objects(with_extension(objects, ".csv"))


_ZIP_ARROW = pa.schema([("source_file", pa.string()), ("member", pa.string()), ("record_index", pa.int64()),
                        ("record", pa.string()), ("error", pa.string())])


_PARTS_ARROW = pa.schema([("source_file", pa.string()), ("member", pa.string()), ("place", pa.int64()), ("data", pa.binary()),
                          ("method", pa.int64()), ("crc", pa.int64()), ("size", pa.int64()), ("error", pa.string())])
_PARTS = "source_file string, member string, place long, data binary, method long, crc long, size long, error string"


def _parts_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _objects(batches):
        for part in unpack.zip_parts(content or b""):
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((path, *part), _PARTS_ARROW)], schema=_PARTS_ARROW)


def _records_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for i in range(len(batch)):
                path, *part = (column[i].as_py() for column in batch.columns)
                for record in unpack.part_records(unpack.ZipPart(*part)):
                    yield path, *record
    yield from _batches(rows(), _ZIP_ARROW)


def unpack_zip_records(objects: DataFrame) -> DataFrame:
    """Every element of every member of every ZIP object, plus member and archive error rows.

    ``error`` is null for records; 'bad_json' marks where a member broke off,
    'bad_archive' an object that is not a readable archive.
    """
    return parse_zip_objects(with_extension(objects, ".zip"))


def parse_zip_objects(objects: DataFrame) -> DataFrame:
    """Records and error rows of the given (path, content) objects, each read as a ZIP archive.

    Members are cut out of their archive first and then unpacked in tasks of their own, so that
    one large archive keeps many tasks busy.
    """
    parts = _spread(objects.select("path", "content")).mapInArrow(_parts_task, _PARTS)
    return parts.repartition(_tasks(objects), "source_file", "place").mapInArrow(_records_task, ZIP_RECORDS)


def explode_json_arrays(objects: DataFrame) -> DataFrame:
    """One row per array element of each ZIP member (elements before any break)."""
    return (unpack_zip_records(objects).where(F.col("error").isNull())
            .select("source_file", "member", "record_index", "record"))


_MEMBERS_ARROW = pa.schema([("source_file", pa.string()), ("member", pa.string()),
                            ("member_index", pa.int64()), ("size", pa.int64())])


def _members_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for path, content in _objects(batches):
            try:
                infos = unpack.zip_members(content or b"")
            except Exception:
                continue
            for i, info in enumerate(infos):
                yield path, info.filename, i, info.file_size
    yield from _batches(rows(), _MEMBERS_ARROW)


def explode_zip_members(objects: DataFrame) -> DataFrame:
    """Members of every readable ZIP object in archive order, directories skipped."""
    zips = _spread(with_extension(objects, ".zip").select("path", "content"))
    return zips.mapInArrow(_members_task, ZIP_MEMBERS)


# Characters that end a line when text is split into lines (as Python's str.splitlines does).
_NOT_LINE_BREAK = "[^\\r\\n\\x0b\\x0c\\x1c\\x1d\\x1e\\x85\\u2028\\u2029]"


def csv_header_variants(objects: DataFrame) -> DataFrame:
    """Distinct first lines of the CSV objects, with file counts and whether user_id is named.

    Runs in the JVM; a header is the text before the first line break.
    """
    csvs = with_extension(objects, ".csv").where(F.length("content") > 0)
    header = F.regexp_extract(F.make_valid_utf8(F.col("content").cast("string")), f"^({_NOT_LINE_BREAK}*)", 1)
    return (csvs.select(header.alias("header"))
            .groupBy("header")
            .agg(F.count(F.lit(1)).alias("files"))
            .withColumn("has_user_id", F.array_contains(F.split("header", ","), "user_id"))
            .select("header", "files", "has_user_id"))
