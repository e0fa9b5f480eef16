"""Reference SQL (DuckDB dialect) for the code-scan jobs, used to test them independently.

Each constant states what the job of the same name returns, over the delivered tables
registered as views under their own names (``scan_documents``, ``scan_reports``). The
threshold is the default, HIGH (rank 2).
"""

# Nested documents --------------------------------------------------------------------

FINDINGS_FLATTEN = """
WITH runs AS (
  SELECT path AS source, unnest(range(0, len(runs))) AS run_pos, unnest(runs) AS run
  FROM scan_documents
), results AS (
  SELECT source, run_pos, unnest(range(0, len(run.results))) AS result_pos,
         unnest(run.results) AS r
  FROM runs
)
SELECT source, CAST(run_pos AS INTEGER) AS run_pos, CAST(result_pos AS INTEGER) AS result_pos,
       coalesce(r.ruleId, '') AS rule_id, coalesce(r.message.text, '') AS message,
       r.properties.severity AS prop_severity, r.level AS level
FROM results
"""

_RANKED = f"""
WITH flat AS ({FINDINGS_FLATTEN}),
resolved AS (
  SELECT *, upper(coalesce(nullif(prop_severity, ''), nullif(level, ''), '')) AS severity FROM flat
)
SELECT *, CASE severity WHEN 'LOW' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'HIGH' THEN 2
                        WHEN 'CRITICAL' THEN 3 END AS severity_rank
FROM resolved
"""

FINDINGS_SEVERITY = f"""
SELECT source, run_pos, result_pos, severity, severity_rank FROM ({_RANKED})
"""

FINDINGS_AT_OR_ABOVE = f"""
SELECT source, run_pos, result_pos, severity, severity_rank, rule_id, message
FROM ({_RANKED}) WHERE severity_rank >= 2
"""

FINDINGS_PER_REPORT = f"""
WITH kept AS (
  SELECT source, count(*) AS results, count(*) FILTER (WHERE severity_rank >= 2) AS kept
  FROM ({_RANKED}) GROUP BY source
)
SELECT d.path AS source, coalesce(k.results, 0) AS results, coalesce(k.kept, 0) AS kept
FROM scan_documents d LEFT JOIN kept k ON d.path = k.source
"""

FINDINGS_GATE = f"""
SELECT count(*) AS files_scanned, CAST(coalesce(sum(kept), 0) AS BIGINT) AS findings,
       coalesce(sum(kept), 0) > 0 AS failed
FROM ({FINDINGS_PER_REPORT})
"""

FINDINGS_FIRST_N = f"""
WITH top AS (
  SELECT * FROM ({FINDINGS_AT_OR_ABOVE})
  ORDER BY string_split(source, '/'), run_pos, result_pos LIMIT 30
)
SELECT CAST(row_number() OVER (ORDER BY string_split(source, '/'), run_pos, result_pos) AS INTEGER)
         AS pos,
       severity, rule_id, source, substring(message, 1, 200) AS message
FROM top
"""

SEVERITY_DISTRIBUTION = f"""
SELECT severity, count(*) AS findings, min(severity_rank) AS severity_rank
FROM ({_RANKED}) GROUP BY severity
"""

KEPT_FINDINGS_BY_RULE = f"""
SELECT rule_id, count(*) AS findings, count(DISTINCT source) AS files
FROM ({FINDINGS_AT_OR_ABOVE}) GROUP BY rule_id
"""

# Raw report files ----------------------------------------------------------------------

# Counted reports: the last path segment ends with '.sarif'.
_PARSED = """
SELECT path AS source, json_valid(content) AS readable,
       CASE WHEN json_valid(content) AND json_type(content, '$.runs') = 'ARRAY'
            THEN CAST(json_extract(content, '$.runs') AS JSON[]) END AS runs
FROM scan_reports
WHERE regexp_matches(path, '[.]sarif$')
"""

FINDINGS_SCAN = f"""
SELECT source, readable,
       CASE WHEN readable THEN CAST(coalesce(len(runs), 0) AS INTEGER) END AS runs,
       CASE WHEN readable THEN CAST(coalesce(list_sum(list_transform(runs,
              lambda x: CASE WHEN json_type(x, '$.results') = 'ARRAY'
                        THEN json_array_length(x, '$.results') ELSE 0 END)), 0) AS BIGINT) END
         AS results
FROM ({_PARSED})
"""

FINDINGS_UNREADABLE = f"""
SELECT source FROM ({_PARSED}) WHERE NOT readable
"""


def _set_text(path: str) -> str:
    """Text of a JSON field when it counts as set (not missing, null, '', 0, false, [] or {})."""
    t = f"json_type(r, '{path}')"
    v = f"json_extract_string(r, '{path}')"
    return f"""CASE
      WHEN {t} = 'VARCHAR' AND {v} <> '' THEN {v}
      WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST({v} AS DOUBLE) <> 0 THEN {v}
      WHEN {t} = 'BOOLEAN' AND {v} = 'true' THEN {v}
      WHEN {t} IN ('ARRAY', 'OBJECT') AND json_extract(r, '{path}')::VARCHAR NOT IN ('[]', '{{}}')
        THEN json_extract(r, '{path}')::VARCHAR
    END"""


_REPORT_RESULTS = f"""
WITH runs AS (
  SELECT source, unnest(range(0, len(runs))) AS run_pos, unnest(runs) AS run
  FROM ({_PARSED}) WHERE readable
), results AS (
  SELECT source, run_pos,
         CASE WHEN json_type(run, '$.results') = 'ARRAY'
              THEN CAST(json_extract(run, '$.results') AS JSON[]) END AS rs
  FROM runs
), flat AS (
  SELECT source, run_pos, unnest(range(0, len(rs))) AS result_pos, unnest(rs) AS r FROM results
), resolved AS (
  SELECT source, CAST(run_pos AS INTEGER) AS run_pos, CAST(result_pos AS INTEGER) AS result_pos,
         coalesce(json_extract_string(r, '$.ruleId'), '') AS rule_id,
         coalesce(json_extract_string(r, '$.message.text'), '') AS message,
         upper(coalesce({_set_text('$.properties.severity')}, {_set_text('$.level')}, ''))
           AS severity
  FROM flat
)
SELECT *, CASE severity WHEN 'LOW' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'HIGH' THEN 2
                        WHEN 'CRITICAL' THEN 3 END AS severity_rank
FROM resolved
"""

FINDINGS_FLATTEN_REPORTS = f"""
SELECT source, run_pos, result_pos, rule_id, message, severity, severity_rank
FROM ({_REPORT_RESULTS})
"""

FINDINGS_FIRST_N_REPORTS = f"""
WITH top AS (
  SELECT * FROM ({_REPORT_RESULTS}) WHERE severity_rank >= 2
  ORDER BY string_split(source, '/'), run_pos, result_pos LIMIT 30
)
SELECT CAST(row_number() OVER (ORDER BY string_split(source, '/'), run_pos, result_pos) AS INTEGER)
         AS pos,
       severity, rule_id, source, substring(message, 1, 200) AS message
FROM top
"""

SARIF_SEVERITY_GATE = f"""
SELECT (SELECT count(*) FROM ({_PARSED})) AS files_scanned,
       count(*) AS findings, count(*) > 0 AS failed
FROM ({_REPORT_RESULTS}) WHERE severity_rank >= 2
"""

FINDINGS_BY_TOOL = """
WITH runs AS (
  SELECT path AS source, unnest(runs) AS run FROM scan_documents
), results AS (
  SELECT source, run.tool.driver.name AS tool, unnest(run.results) AS r FROM runs
), ranked AS (
  SELECT source, tool,
         CASE upper(coalesce(nullif(r.properties.severity, ''), nullif(r.level, ''), ''))
              WHEN 'LOW' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'HIGH' THEN 2 WHEN 'CRITICAL' THEN 3 END
           AS severity_rank
  FROM results
)
SELECT tool, count(*) AS findings, count(DISTINCT source) AS files
FROM ranked WHERE severity_rank >= 2 GROUP BY tool
"""

GATE_BY_THRESHOLD = f"""
WITH ranked AS ({_RANKED}),
thresholds AS (
  SELECT * FROM (VALUES ('LOW', 0), ('MEDIUM', 1), ('HIGH', 2), ('CRITICAL', 3)) t(threshold, min_rank)
)
SELECT t.threshold, t.min_rank,
       (SELECT count(*) FROM ranked r WHERE r.severity_rank >= t.min_rank) AS findings,
       (SELECT count(*) FROM ranked r WHERE r.severity_rank >= t.min_rank) > 0 AS failed
FROM thresholds t
"""
