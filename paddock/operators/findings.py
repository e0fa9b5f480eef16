"""Findings analytics over code-scan documents.

Two document forms are handled:

- nested documents with a fixed schema (``runs`` as an array of structs), and
- parsed JSON documents (from ``paddock.sources.reports.parse``), whose results are VARIANT values.

Row-level findings come from ``posexplode`` and keep 0-based positions; their expressions
run in generated code. Counts explode the same way, keeping one row for a document
without results: gate totals are then one global aggregation, and per-document counts
reduce each document to one row inside its task before any shuffle.
Grouped counts aggregate partially in every task, so a rule or severity that holds a third
of all findings sends one partial row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.paths import path_order
from paddock.functions.severity import (
    DEFAULT_THRESHOLD,
    SEVERITY_RANKS,
    rank_of,
    resolve,
    resolve_json,
    threshold_rank,
)

# The gate lists the first 30 kept findings, with messages cut to 200 characters.
FIRST_N, MESSAGE_WIDTH = 30, 200


def _length(arr: Column) -> Column:
    """Element count of an array, 0 for a null array, whatever ``sizeOfNull`` is set to."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


# Nested documents -------------------------------------------------------------------------


def flatten(docs: DataFrame, source_col: str = "path") -> DataFrame:
    """One row per result of each run: positions, rule, message and the raw severity fields.

    Null or empty ``runs`` or ``results`` give no rows. A null rule ID or message text
    becomes ''; ``prop_severity`` and ``level`` stay as stored.
    """
    runs = docs.select(
        F.col(source_col).alias("source"), F.posexplode("runs").alias("run_pos", "run")
    )
    results = runs.select(
        "source", "run_pos", F.posexplode("run.results").alias("result_pos", "r")
    )
    return results.select(
        "source",
        "run_pos",
        "result_pos",
        F.coalesce(F.col("r.ruleId"), F.lit("")).alias("rule_id"),
        F.coalesce(F.col("r.message.text"), F.lit("")).alias("message"),
        F.col("r.properties.severity").alias("prop_severity"),
        F.col("r.level").alias("level"),
    )


def with_severity(findings: DataFrame, ranks: Mapping[str, int] = SEVERITY_RANKS) -> DataFrame:
    """Adds ``severity`` (resolved, upper-cased) and ``severity_rank`` (null when unranked)."""
    severity = resolve(F.col("prop_severity"), F.col("level"))
    return findings.withColumn("severity", severity).withColumn(
        "severity_rank", rank_of(F.col("severity"), ranks)
    )


def at_or_above(
    ranked: DataFrame, threshold: str | None = DEFAULT_THRESHOLD, ranks: Mapping[str, int] = SEVERITY_RANKS
) -> DataFrame:
    """Findings whose rank is at least the threshold's; unranked findings never pass."""
    return ranked.where(F.col("severity_rank") >= F.lit(threshold_rank(threshold, ranks)))


def _first_of_document(run_pos: Column, result_pos: Column) -> Column:
    """True on exactly one exploded row of each document: its first run's first result."""
    return (F.coalesce(run_pos, F.lit(0)) == 0) & (F.coalesce(result_pos, F.lit(0)) == 0)


def document_results(
    docs: DataFrame,
    threshold: str | None = DEFAULT_THRESHOLD,
    keys: tuple[str, ...] = ("path",),
    ranks: Mapping[str, int] = SEVERITY_RANKS,
) -> DataFrame:
    """(keys..., run_pos, result_pos, kept) with one row per result.

    A document without results still gives one row, with null positions, so every
    document is represented in the counts built on these rows.
    """
    minimum = threshold_rank(threshold, ranks)
    runs = docs.select(*keys, F.posexplode_outer("runs").alias("run_pos", "run"))
    results = runs.select(*keys, "run_pos", F.posexplode_outer("run.results").alias("result_pos", "r"))
    severity = resolve(F.col("r.properties.severity"), F.col("r.level"))
    return results.select(
        *keys, "run_pos", "result_pos", F.coalesce(rank_of(severity, ranks) >= minimum, F.lit(False)).alias("kept")
    )


def per_document(results: DataFrame, keys: tuple[str, ...], source_col: str = "path") -> DataFrame:
    """(source, results, kept) per document from ``document_results`` rows.

    All rows of a document come from one input row, so the partial aggregation in each
    task already reduces a document to one row; only that row is shuffled.
    """
    return results.groupBy(*keys).agg(
        F.count("result_pos").alias("results"), F.count(F.when(F.col("kept"), F.lit(1))).alias("kept")
    ).select(F.col(source_col).alias("source"), "results", "kept")


def gate_totals(results: DataFrame) -> DataFrame:
    """One row from ``document_results`` rows: documents scanned, findings kept, failed.

    A single global aggregation with no grouping: every task sends one partial row.
    An empty input gives 0, 0, false.
    """
    first = _first_of_document(F.col("run_pos"), F.col("result_pos"))
    return results.agg(
        F.count(F.when(first, F.lit(1))).alias("files_scanned"),
        F.count(F.when(F.col("kept"), F.lit(1))).alias("findings"),
    ).withColumn("failed", F.col("findings") > 0)


def first_n(kept: DataFrame, n: int = FIRST_N, width: int = MESSAGE_WIDTH) -> DataFrame:
    """The first ``n`` kept findings in file, run and result order, messages cut to ``width``.

    The file order compares paths segment by segment. Spark's top-k keeps ``n`` rows per
    task and merges them, so the input is never sorted or collected as a whole.
    """
    order = [path_order(F.col("source")), F.col("run_pos"), F.col("result_pos")]
    top = kept.select(
        "severity", "rule_id", "source", "run_pos", "result_pos", "message"
    ).orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one window is bounded by n.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "severity",
        "rule_id",
        "source",
        F.substring(F.coalesce(F.col("message"), F.lit("")), 1, width).alias("message"),
    )


def severity_counts(ranked: DataFrame, ranks: Mapping[str, int] = SEVERITY_RANKS) -> DataFrame:
    """Findings per resolved severity value, with the value's rank (null when unranked)."""
    return ranked.groupBy("severity").agg(F.count(F.lit(1)).alias("findings")).select(
        "severity", "findings", rank_of(F.col("severity"), ranks).alias("severity_rank")
    )


def kept_by_rule(kept: DataFrame) -> DataFrame:
    """Kept findings and the distinct files holding them, per rule ID (case counts).

    The distinct count is planned as an aggregation on (rule, file) first, so a rule with
    a large share of findings is spread over tasks by file before it is counted.
    """
    return kept.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("source").alias("files")
    )


def kept_per_threshold(ranked: DataFrame, ranks: Mapping[str, int] = SEVERITY_RANKS) -> DataFrame:
    """Findings kept and the gate outcome at every threshold, from one pass over the findings.

    One global aggregation counts, for each threshold, the findings ranked at or above
    it; the single result row is then turned into one row per threshold.
    """
    counts = ranked.agg(
        *[F.count(F.when(F.col("severity_rank") >= F.lit(rank), F.lit(1))).alias(name) for name, rank in ranks.items()]
    )
    per_threshold = counts.unpivot([], list(ranks), "threshold", "findings")
    return per_threshold.select(
        "threshold",
        rank_of(F.col("threshold"), ranks).alias("min_rank"),
        "findings",
        (F.col("findings") > 0).alias("failed"),
    )


def kept_by_tool(
    docs: DataFrame,
    threshold: str | None = DEFAULT_THRESHOLD,
    source_col: str = "path",
    ranks: Mapping[str, int] = SEVERITY_RANKS,
) -> DataFrame:
    """Kept findings and the files holding them, per scanning tool (a run's tool.driver.name).

    Tools with no kept finding are not listed; a run without a tool name is its own group.
    """
    runs = docs.select(F.col(source_col).alias("source"), F.explode("runs").alias("run"))
    results = runs.select(
        "source", F.col("run.tool.driver.name").alias("tool"), F.explode("run.results").alias("r")
    )
    severity = resolve(F.col("r.properties.severity"), F.col("r.level"))
    kept = results.where(rank_of(severity, ranks) >= F.lit(threshold_rank(threshold, ranks)))
    return kept.groupBy("tool").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("source").alias("files")
    )


# Parsed JSON documents --------------------------------------------------------------------


def json_text(value: Column, path: str) -> Column:
    """A field as text, '' when missing or null."""
    return F.coalesce(F.try_variant_get(value, path, "string"), F.lit(""))


def json_summary(parsed: DataFrame) -> DataFrame:
    """(source, readable, runs, results) per report; counts are null for unreadable ones."""
    runs, readable = F.col("runs"), F.col("readable")
    results = F.aggregate(runs, F.lit(0).cast("long"), lambda acc, run: acc + _length(run))
    return parsed.select(
        "source",
        "readable",
        F.when(readable, _length(runs)).cast("int").alias("runs"),
        F.when(readable, F.coalesce(results, F.lit(0).cast("long"))).alias("results"),
    )


def json_flatten(parsed: DataFrame, ranks: Mapping[str, int] = SEVERITY_RANKS) -> DataFrame:
    """One ranked row per result of each run of each readable report."""
    runs = parsed.select("source", F.posexplode("runs").alias("run_pos", "run"))
    results = runs.select(
        "source", "run_pos", F.posexplode("run").alias("result_pos", "r")
    )
    r = F.col("r")
    return results.select(
        "source",
        "run_pos",
        "result_pos",
        json_text(r, "$.ruleId").alias("rule_id"),
        json_text(r, "$.message.text").alias("message"),
        resolve_json(r).alias("severity"),
    ).withColumn("severity_rank", rank_of(F.col("severity"), ranks))


def json_document_results(
    parsed: DataFrame, threshold: str | None = DEFAULT_THRESHOLD, ranks: Mapping[str, int] = SEVERITY_RANKS
) -> DataFrame:
    """As ``document_results``, for parsed reports (source, readable, runs).

    An unreadable report gives one row without results.
    """
    minimum = threshold_rank(threshold, ranks)
    runs = parsed.select("source", F.posexplode_outer("runs").alias("run_pos", "run"))
    results = runs.select(
        "source", "run_pos", F.posexplode_outer("run").alias("result_pos", "r")
    )
    kept = F.coalesce(rank_of(resolve_json(F.col("r")), ranks) >= minimum, F.lit(False))
    return results.select("source", "run_pos", "result_pos", kept.alias("kept"))
