"""The command line: the gate's exit status and a job run by name."""

from __future__ import annotations

import json
import os

from paddock.__main__ import GATE_FAILED, main


def _write(folder, name, doc):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps(doc))


def test_gate_exit_status(spark, scratch_dir, capsys):
    # Report contents are made up for the test.
    _write(scratch_dir, "a/results.sarif", {"runs": [{"results": [{"ruleId": "R1", "level": "low"}]}]})
    assert main(["gate", scratch_dir]) == 0
    _write(scratch_dir, "b/results.sarif", {"runs": [{"results": [{"ruleId": "R2", "properties": {"severity": "critical"}}]}]})
    assert main(["gate", scratch_dir, "high"]) == GATE_FAILED
    assert main(["gate", scratch_dir, "CRITICAL"]) == GATE_FAILED
    assert main(["gate", os.path.join(scratch_dir, "missing")]) == 0
    out = capsys.readouterr().out
    assert "SARIF files scanned: 2" in out and "- CRITICAL R2" in out


def test_job_by_name(spark, data_root, capsys):
    assert main(["job", "findings_gate", os.path.join(data_root, "sf0.001")]) == 0
    assert "files_scanned" in capsys.readouterr().out
