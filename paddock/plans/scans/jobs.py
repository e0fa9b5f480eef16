"""Code-scan jobs, each a function of a SparkSession and the folder holding the delivered tables.

Delivered tables: ``scan_reports`` (one row per file found under a scan output folder:
path and full text) and ``scan_documents`` (readable reports already parsed into nested
form). The severity gate keeps findings ranked at or above a threshold and fails when any
is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.severity import DEFAULT_THRESHOLD
from paddock.operators import findings
from paddock.plans.racing.layers import Layers
from paddock.sources import reports as report_source
from paddock.sources.delivered import load
from paddock.sources.tables import overwrite_table


# A scan document is identified by its key and path.
DOCUMENT_KEYS = ("doc_id", "path")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable scan reports in nested form (doc_id, path, runs)."""
    return load(spark, tables_dir, "scan_documents")


def parsed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted reports (names ending in .sarif) as (source, readable, runs)."""
    return report_source.parse(report_source.counted(load(spark, tables_dir, "scan_reports")))


# Nested documents ----------------------------------------------------------------------


def findings_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result of each run of each document, with positions and defaults."""
    return findings.flatten(scan_documents(spark, tables_dir))


def findings_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each finding's resolved severity and rank."""
    ranked = findings.with_severity(findings.flatten(scan_documents(spark, tables_dir)))
    return ranked.select("source", "run_pos", "result_pos", "severity", "severity_rank")


def _kept(spark: SparkSession, tables_dir: str, threshold: str | None) -> DataFrame:
    ranked = findings.with_severity(findings.flatten(scan_documents(spark, tables_dir)))
    return findings.at_or_above(ranked, threshold)


def findings_at_or_above(spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD) -> DataFrame:
    """Findings ranked at or above ``threshold`` (unknown thresholds mean HIGH)."""
    return _kept(spark, tables_dir, threshold).select(
        "source", "run_pos", "result_pos", "severity", "severity_rank", "rule_id", "message"
    )


def findings_gate(spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD) -> DataFrame:
    """Documents scanned, findings kept and whether the gate fails, in one row."""
    return findings.gate_totals(findings.document_results(scan_documents(spark, tables_dir), threshold, DOCUMENT_KEYS))


def findings_first_n(spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD) -> DataFrame:
    """The first thirty kept findings in file, run and result order."""
    return findings.first_n(_kept(spark, tables_dir, threshold))


def findings_per_report(spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD) -> DataFrame:
    """All and kept findings per document, to show where blocking findings come from."""
    results = findings.document_results(scan_documents(spark, tables_dir), threshold, DOCUMENT_KEYS)
    return findings.per_document(results, DOCUMENT_KEYS)


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per resolved severity value, with the value's rank."""
    ranked = findings.with_severity(findings.flatten(scan_documents(spark, tables_dir)))
    return findings.severity_counts(ranked)


def kept_findings_by_rule(spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD) -> DataFrame:
    """Kept findings and the files they occur in, per rule ID."""
    return findings.kept_by_rule(_kept(spark, tables_dir, threshold))


def gate_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings kept and whether the gate fails at each of the four thresholds."""
    ranked = findings.with_severity(findings.flatten(scan_documents(spark, tables_dir)))
    return findings.kept_per_threshold(ranked)


def findings_by_tool(spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD) -> DataFrame:
    """Kept findings and the files they occur in, per scanning tool."""
    return findings.kept_by_tool(scan_documents(spark, tables_dir), threshold)


# Raw report files ----------------------------------------------------------------------


def findings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counted report: whether it parses, and how many runs and results it holds."""
    return findings.json_summary(parsed_reports(spark, tables_dir))


def findings_unreadable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted reports that are not valid JSON; they yield no findings."""
    return parsed_reports(spark, tables_dir).where(~F.col("readable")).select("source")


def findings_flatten_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ranked row per result of each run of each readable report."""
    return findings.json_flatten(parsed_reports(spark, tables_dir))


def findings_first_n_reports(
    spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD
) -> DataFrame:
    """The gate's listing: the first thirty kept findings of the raw reports."""
    ranked = findings.json_flatten(parsed_reports(spark, tables_dir))
    return findings.first_n(findings.at_or_above(ranked, threshold))


@dataclass
class GateReport:
    """The severity gate's outcome: the totals row, unreadable reports and the first findings."""

    totals: DataFrame
    unreadable: DataFrame
    first_findings: DataFrame


def severity_gate(parsed: DataFrame, threshold: str | None = DEFAULT_THRESHOLD) -> GateReport:
    """The severity gate over parsed reports (source, readable, runs).

    ``totals`` counts every report, unreadable ones included; unreadable reports are
    listed and yield no findings, and never fail the gate. No reports pass the gate.
    """
    ranked = findings.json_flatten(parsed)
    return GateReport(
        totals=findings.gate_totals(findings.json_document_results(parsed, threshold)),
        unreadable=parsed.where(~F.col("readable")).select("source"),
        first_findings=findings.first_n(findings.at_or_above(ranked, threshold)),
    )


def gate_report_files(spark: SparkSession, path: str, threshold: str | None = DEFAULT_THRESHOLD) -> GateReport:
    """The severity gate over report files: one file of any name, or every *.sarif below a folder.

    A missing path or a folder without reports passes the gate.
    """
    return severity_gate(report_source.parse(report_source.read_report_files(spark, path)), threshold)


def sarif_severity_gate(
    spark: SparkSession, tables_dir: str, threshold: str | None = DEFAULT_THRESHOLD, schema: str = "golden"
) -> DataFrame:
    """Files scanned, findings kept and whether the gate fails, over the raw reports.

    The reports that can't be read and the first kept findings are written to the tables ``gate_unreadable`` and
    ``gate_first_findings`` of ``schema``, replacing those of the last run.
    """
    report = severity_gate(parsed_reports(spark, tables_dir), threshold)
    root = Layers.in_session(spark).location
    overwrite_table(report.unreadable, f"{schema}.gate_unreadable", location_root=root)
    overwrite_table(report.first_findings, f"{schema}.gate_first_findings", location_root=root)
    return report.totals
