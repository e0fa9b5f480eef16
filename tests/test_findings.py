"""Findings analytics: severity resolution, document shapes, the gate and the first-n listing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from paddock.functions.severity import threshold_rank
from paddock.operators import findings
from paddock.plans.scans import jobs
from paddock.sources import reports

DOC_SCHEMA = (
    "doc_id bigint, path string, runs array<struct<results: array<struct<ruleId: string, level: string, "
    "message: struct<text: string>, properties: struct<severity: string>>>>>"
)

# (prop_severity, level, resolved severity, kept at HIGH)
SEVERITY_CASES = [
    ("critical", "note", "CRITICAL", True),
    ("Medium", "high", "MEDIUM", False),
    ("", "high", "HIGH", True),
    (None, "high", "HIGH", True),
    (None, "error", "ERROR", False),
    ("info", "high", "INFO", False),
    (None, None, "", False),
    (" HIGH", None, " HIGH", False),
    ("low", "critical", "LOW", False),
]


def _result(rule, sev, level, text="m"):
    return (rule, level, (text,), (sev,))


def test_severity_resolution_table(spark):
    runs = [([_result("R", s, l) for s, l, _, _ in SEVERITY_CASES],)]
    docs = spark.createDataFrame([(1, "a.sarif", runs)], DOC_SCHEMA)
    ranked = findings.with_severity(findings.flatten(docs)).orderBy("result_pos").collect()
    assert [r.severity for r in ranked] == [c[2] for c in SEVERITY_CASES]
    kept = findings.at_or_above(findings.with_severity(findings.flatten(docs)), "HIGH")
    assert sorted(r.result_pos for r in kept.collect()) == [i for i, c in enumerate(SEVERITY_CASES) if c[3]]


@pytest.mark.parametrize("threshold,rank", [("high", 2), ("LOW", 0), ("Critical", 3), ("bogus", 2), (None, 2), ("", 2)])
def test_threshold_names(threshold, rank):
    assert threshold_rank(threshold) == rank


def test_empty_and_null_parts_give_no_rows_but_count_as_documents(spark):
    docs = spark.createDataFrame(
        [
            (1, "a.sarif", None),
            (2, "b.sarif", []),
            (3, "c.sarif", [(None,), ([],)]),
            (4, "d.sarif", [([(None, "high", None, None), ("R1", None, ("t",), ("HIGH",))],)]),
        ],
        DOC_SCHEMA,
    )
    flat = findings.flatten(docs).orderBy("result_pos").collect()
    assert [(r.source, r.run_pos, r.result_pos, r.rule_id, r.message) for r in flat] == [
        ("d.sarif", 0, 0, "", ""),
        ("d.sarif", 0, 1, "R1", "t"),
    ]
    results = findings.document_results(docs, "HIGH", ("doc_id", "path"))
    per_doc = {r.source: (r.results, r.kept) for r in findings.per_document(results, ("doc_id", "path")).collect()}
    assert per_doc == {"a.sarif": (0, 0), "b.sarif": (0, 0), "c.sarif": (0, 0), "d.sarif": (2, 2)}
    assert tuple(findings.gate_totals(results).first()) == (4, 2, True)


def test_gate_of_nothing_passes(spark):
    docs = spark.createDataFrame([], DOC_SCHEMA)
    assert tuple(findings.gate_totals(findings.document_results(docs)).first()) == (0, 0, False)


def test_first_n_orders_by_path_segments_and_cuts_messages(spark):
    long_text = "x" * 201
    docs = spark.createDataFrame(
        [
            (1, "a.sarif", [([_result("R", "HIGH", None, long_text)] * 16,)]),
            (2, "a/b.sarif", [([_result("R", "HIGH", None, long_text)] * 15,)]),
        ],
        DOC_SCHEMA,
    )
    kept = findings.at_or_above(findings.with_severity(findings.flatten(docs)))
    top = findings.first_n(kept).collect()
    assert len(top) == 30
    assert [r.pos for r in top] == list(range(1, 31))
    assert [r.source for r in top] == ["a/b.sarif"] * 15 + ["a.sarif"] * 15
    assert all(len(r.message) == 200 for r in top)
    totals = findings.gate_totals(findings.document_results(docs))
    assert tuple(totals.first()) == (2, 31, True)


def test_kept_by_rule_counts_files(spark):
    docs = spark.createDataFrame(
        [
            (1, "a.sarif", [([_result("HOT", "HIGH", None), _result("HOT", "high", None), _result("hot", "HIGH", None)],)]),
            (2, "b.sarif", [([_result("HOT", "CRITICAL", None), _result(None, "HIGH", None), _result("X", "LOW", None)],)]),
        ],
        DOC_SCHEMA,
    )
    kept = findings.at_or_above(findings.with_severity(findings.flatten(docs)))
    got = {r.rule_id: (r.findings, r.files) for r in findings.kept_by_rule(kept).collect()}
    assert got == {"HOT": (3, 2), "hot": (1, 1), "": (1, 1)}


# Report texts below are made up for the test, including the deliberately broken ones.
REPORTS = {
    "scans/a/results.sarif": json.dumps(
        {"runs": [{"results": [
            {"ruleId": "R1", "level": "note", "properties": {"severity": "critical"}, "message": {"text": "é ünïcode"}},
            {"ruleId": "R2", "properties": {"severity": 0}, "level": "high"},
            {"ruleId": "R3", "properties": {"severity": 3}, "level": "high"},
            {"properties": None, "message": None, "level": "HIGH"},
            {"properties": {"severity": ""}, "level": ""},
        ]}, {"tool": {}}]}
    ),
    "scans/b.sarif": '{"runs": [{"results": [{"ruleId": "T", "level": "high"}',
    "scans/c.sarif": "",
    "scans/d.sarif": "{}",
    "scans/e.sarif": '{"runs": null}',
    "scans/f.sarif": '[{"runs": [{"results": [{"level": "high"}]}]}]',
    "scans/report.json": json.dumps({"runs": [{"results": [{"level": "critical"}]}]}),
    "scans/REPORT.SARIF": json.dumps({"runs": [{"results": [{"level": "critical"}]}]}),
    "scans/.cache/prev.sarif": json.dumps({"runs": [{"results": [{"level": "low"}]}]}),
}


def _reports(spark):
    rows = [(i, p, c) for i, (p, c) in enumerate(REPORTS.items())]
    return spark.createDataFrame(rows, "report_id bigint, path string, content string")


def test_report_scan_counts_and_readability(spark):
    parsed = reports.parse(reports.counted(_reports(spark)))
    got = {r.source: (r.readable, r.runs, r.results) for r in findings.json_summary(parsed).collect()}
    assert got == {
        "scans/a/results.sarif": (True, 2, 5),
        "scans/b.sarif": (False, None, None),
        "scans/c.sarif": (False, None, None),
        "scans/d.sarif": (True, 0, 0),
        "scans/e.sarif": (True, 0, 0),
        "scans/f.sarif": (True, 0, 0),
        "scans/.cache/prev.sarif": (True, 1, 1),
    }


def test_report_findings_resolve_json_values(spark):
    parsed = reports.parse(reports.counted(_reports(spark)))
    flat = findings.json_flatten(parsed).where(F.col("source") == "scans/a/results.sarif").orderBy("result_pos").collect()
    assert [(r.rule_id, r.severity, r.severity_rank) for r in flat] == [
        ("R1", "CRITICAL", 3),
        ("R2", "HIGH", 2),
        ("R3", "3", None),
        ("", "HIGH", 2),
        ("", "", None),
    ]
    assert flat[0].message == "é ünïcode"
    gate = jobs.severity_gate(parsed)
    assert tuple(gate.totals.first()) == (7, 3, True)
    assert sorted(r.source for r in gate.unreadable.collect()) == ["scans/b.sarif", "scans/c.sarif"]
    assert [r.rule_id for r in gate.first_findings.collect()] == ["R1", "R2", ""]


def test_report_files_read_from_a_folder_or_one_file(spark, scratch_dir):
    for rel, content in REPORTS.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(content)
    folder = reports.read_report_files(spark, os.path.join(scratch_dir, "scans"))
    found = {r.path.split("/scans/")[1]: r.content for r in folder.collect()}
    # Hidden folders, names that begin with '_' and empty files count.
    assert found == {k.removeprefix("scans/"): v for k, v in REPORTS.items() if k.endswith(".sarif")}
    single = reports.read_report_files(spark, os.path.join(scratch_dir, "scans", "report.json"))
    assert [r.path.rsplit("/", 1)[1] for r in single.collect()] == ["report.json"]
    totals = jobs.gate_report_files(spark, os.path.join(scratch_dir, "scans", "report.json")).totals
    assert tuple(totals.first()) == (1, 1, True)


def test_missing_report_path_passes_the_gate(spark, scratch_dir):
    gate = jobs.gate_report_files(spark, os.path.join(scratch_dir, "nothing-here"))
    assert tuple(gate.totals.first()) == (0, 0, False)
    assert gate.unreadable.count() == 0 and gate.first_findings.count() == 0


# Made-up reports: (content, readable, findings as run, result, rule, message, severity).
ODD_REPORTS = [
    ('{"runs": [{"results": [{"ruleId": "A", "level": "high", "message": {"text": "m"}}]}]}', True, [(0, 0, "A", "m", "HIGH")]),
    ('{"runs": [{"results": [{"level": "high"}]}]} trailing', False, []),
    ('{"runs": [{"results": [{"level": "high"}]}]}{"runs": []}', False, []),
    ('{"runs": []}, {"runs": []}', False, []),
    ('{}, "more": 1', False, []),
    ("{'runs': [{'results': [{'level': 'high'}]}]}", False, []),
    ('{"runs": [{"results": [{"level": "low"', False, []),
    ("", False, []),
    ("[1, 2]", True, []),
    ('{"runs": null}', True, []),
    ('{"runs": {"results": []}}', True, []),
    ('{"version": 1, "version": 2, "runs": [{"results": [{"ruleId": "B", "level": "high"}]}]}', True, [(0, 0, "B", "", "HIGH")]),
    ('{"runs": [{}, {"results": [{"ruleId": "C", "ruleId": "C", "properties": {"severity": "low"}}]}]}', True, [(1, 0, "C", "", "LOW")]),
    ('{"runs": [7, {"results": [7, {"ruleId": 5, "properties": {"severity": 0}, "level": "High"}]}]}', True,
     [(1, 0, "", "", ""), (1, 1, "5", "", "HIGH")]),
    ('{"runs": [{"results": [{"properties": {"severity": 3}, "level": "high"}]}]}', True, [(0, 0, "", "", "3")]),
]


def test_odd_reports_read_as_worked_out_by_hand(spark):
    rows = [(f"{i:02}.sarif", content) for i, (content, _, _) in enumerate(ODD_REPORTS)]
    parsed = reports.parse(spark.createDataFrame(rows, "path string, content string"))
    readable = {r.source: r.readable for r in findings.json_summary(parsed).collect()}
    assert readable == {f"{i:02}.sarif": ok for i, (_, ok, _) in enumerate(ODD_REPORTS)}
    columns = ["source", "run_pos", "result_pos", "rule_id", "message", "severity"]
    found = sorted(map(tuple, findings.json_flatten(parsed).select(columns).collect()))
    assert found == [(f"{i:02}.sarif", *f) for i, (_, _, fs) in enumerate(ODD_REPORTS) for f in fs]
    assert jobs.severity_gate(parsed).totals.first().files_scanned == len(ODD_REPORTS)


def test_a_report_path_with_spaces_is_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "my report+1.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"runs": [{"results": [{"level": "high"}]}]}')
    gate = jobs.gate_report_files(spark, path)
    assert tuple(gate.totals.first()) == (1, 1, True)
    assert gate.first_findings.first().source.endswith("/my report+1.json")


MIXED = '"runs": [7, {"results": [7, "text", null, [1], {"ruleId": "A", "level": "high"}]}, {"results": {"a": 1}}, {}]}'


def test_results_of_any_kind_count_whichever_way_a_report_is_read(spark):
    """Made-up reports: the second repeats a key, so it can't be read as one value."""
    rows = [("a", "{" + MIXED), ("b", '{"version": 1, "version": 2, ' + MIXED), ("c", '{"runs": [], ' + MIXED)]
    parsed = reports.parse(spark.createDataFrame(rows, "path string, content string"))
    assert [tuple(r)[1:] for r in findings.json_summary(parsed).collect()] == [(True, 4, 5)] * 3
    by_report = {s: [] for s in "abc"}
    for r in findings.json_flatten(parsed).collect():
        by_report[r.source].append(tuple(r)[1:])
    assert by_report["a"] == by_report["b"] == by_report["c"] and by_report["a"][4][2:5] == ("A", "", "HIGH")


def test_the_gate_writes_its_lists(spark, scratch_dir):
    rows = [(1, "x/a.sarif", '{"runs": [{"results": [{"ruleId": "A", "level": "high"}]}]}'), (2, "x/_b.sarif", "{"), (3, "x/c.json", "")]
    spark.createDataFrame(rows, "report_id long, path string, content string").write.parquet(f"{scratch_dir}/scan_reports.parquet")
    assert tuple(jobs.sarif_severity_gate(spark, scratch_dir, schema="gate_test").first()) == (2, 1, True)
    assert [r.source for r in spark.table("gate_test.gate_unreadable").collect()] == ["x/_b.sarif"]
    assert [(r.rule_id, r.source) for r in spark.table("gate_test.gate_first_findings").collect()] == [("A", "x/a.sarif")]
