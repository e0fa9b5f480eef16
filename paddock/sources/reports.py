"""Code-scan reports: files or a (path, content) table, parsed into JSON values.

Each report is one document. Its results become VARIANT values, whose fields are read by path
whatever their types; a report that is not valid JSON has none and is counted as unreadable.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.paths import last_segment
from paddock.session import fresh_path

# Files whose name ends with this suffix are counted as reports.
REPORT_SUFFIX = ".sarif"


def _left_out(spark: SparkSession, path: str, suffix: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Reports below a folder that Spark's file listing leaves out: (copy, path) of hidden ones, and paths of empty ones.

    Names that begin with '_' or '.', or lie in such a folder, are hidden. They are copied to a visible name on shared storage.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(conf)
    if not files.exists(root) or files.getFileStatus(root).isFile():
        return [], []
    copies, empty, below = [], [], files.makeQualified(root).toUri().getPath().rstrip("/")
    listed = files.listFiles(root, True)
    while listed.hasNext():
        file = listed.next()
        place = file.getPath()
        if not place.getName().endswith(suffix):
            continue
        if file.getLen() == 0:
            empty.append(place.toString())
        elif any(part[:1] in ("_", ".") for part in place.toUri().getPath()[len(below) :].split("/")):
            copy = jvm.org.apache.hadoop.fs.Path(fresh_path(spark, "report") + "/report.sarif")
            jvm.org.apache.hadoop.fs.FileUtil.copy(files, place, copy.getFileSystem(conf), copy, False, conf)
            copies.append((copy.toString(), place.toString()))
    return copies, empty


def _texts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, content) of whole files."""
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(paths)
    # Spark gives paths with special characters percent-encoded; url_decode would also turn '+' into a space.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(file_path.alias("path"), F.col("value").alias("content"))


def read_report_files(spark: SparkSession, path: str, suffix: str = REPORT_SUFFIX) -> DataFrame:
    """Reports as (path, content): one file of any name, or every ``*suffix`` file below a folder.

    Hidden and empty files count too. Each file is read whole, so a report is never split across tasks; the work spreads
    over files. A missing path gives an empty result.
    """
    schema = "path string, content string"
    try:
        found = _texts(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    # A file named as the path itself is read whatever its name. Files inside a folder
    # never end with the folder's own full path, so this only matches that one file.
    named = path if urlparse(path).scheme else os.path.abspath(path)
    found = found.filter(F.col("path").endswith(suffix) | F.col("path").endswith(named.rstrip("/")))
    copies, empty = _left_out(spark, path, suffix)
    if copies:
        names = spark.createDataFrame(copies, "path string, original string")
        hidden = _texts(spark, [copy for copy, _ in copies]).withColumn("path", _plain_path("path"))
        found = found.union(hidden.join(names.withColumn("path", _plain_path("path")), "path").select("original", "content"))
    if empty:
        found = found.union(spark.createDataFrame([(p, "") for p in empty], schema))
    return found.withColumn("path", _plain_path("path"))


def _plain_path(column: str) -> Column:
    """A local path in one form: ``file:/a`` and ``file:///a`` are the same file."""
    return F.regexp_replace(column, "^file:/+", "file:///")


def counted(reports: DataFrame, path_col: str = "path", suffix: str = REPORT_SUFFIX) -> DataFrame:
    """Reports whose last path segment ends with ``suffix``, case-sensitive."""
    return reports.filter(last_segment(F.col(path_col)).endswith(suffix))


# The fields of a result that the findings are made of; severities may be of any type.
_RESULT = "ruleId string, level variant, message struct<text: string>, properties struct<severity: variant>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "bad"}


def _is_json(content: Column) -> Column:
    """Whether the text is one JSON value and nothing else, of any size.

    As the first member of an object, text after the value breaks the object or adds keys to it.
    """
    wrapped = F.concat(F.lit('{"d":'), content, F.lit(',"'), F.sha2(content, 256), F.lit('":0}'))
    clean = F.from_json(wrapped, "ignored int, bad string", _STRICT)["bad"].isNull()
    return F.coalesce((F.size(F.json_object_keys(wrapped)) == 2) & clean, F.lit(False))


def _elements(text: Column, name: str) -> Column:
    """The elements of the array ``name`` in a JSON object, each as its own text; null if there is no such array."""
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.from_json(text, f"{name} array<string>")[name])


def _result(text: Column) -> Column:
    """One result as a JSON value. Whatever it is, it counts; what VARIANT can't hold is read field by field."""
    return F.coalesce(F.try_parse_json(text), F.to_variant_object(F.from_json(text, _RESULT)))


def parse(reports: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """(source, readable, runs): whether a report is valid JSON, and its results as JSON values by run.

    ``runs`` and a run's ``results`` count only when they are arrays. A report is parsed as one VARIANT value where
    possible. That type holds at most 128 MiB and no repeated keys; other reports are read element by element, of which the last of
    repeated keys counts.
    """
    content = F.col("content")
    whole = F.transform(
        F.try_variant_get(F.try_parse_json(content), "$.runs", "array<variant>"),
        lambda run: F.try_variant_get(run, "$.results", "array<variant>"),
    )
    by_element = F.transform(_elements(content, "runs"), lambda run: F.transform(_elements(run, "results"), _result))
    text = F.col(content_col)
    read = reports.select(F.col(path_col).alias("source"), text.alias("content"), _is_json(text).alias("readable"))
    whole_fits = F.try_parse_json("content").isNotNull()
    return read.select(
        "source", "readable", F.when(F.col("readable"), F.when(whole_fits, whole).otherwise(by_element)).alias("runs")
    )
