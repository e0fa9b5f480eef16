"""Batch and streaming Spark jobs for a motor-racing medallion pipeline and a code-scan severity gate.

The racing side takes delivered circuit and race records through bronze, silver and gold
tables: typed CSV ingestion, cleansing, a fact-to-dimension join, rule-based labels and a
per-season summary. The scan side reads code-scan reports (SARIF JSON), flattens their
findings, resolves and ranks severities and decides whether a severity gate fails.

Layout:

- ``functions``: Column expressions (labels, severity resolution, path ordering).
- ``sources``: readers and table writers (CSV files or CSV line tables, report files,
  catalog tables).
- ``operators``: DataFrame-to-DataFrame steps (cleansing, joins, aggregations, ordering,
  findings analytics, data-quality checks).
- ``plans``: the jobs themselves, as functions of a SparkSession and a folder of tables.
- ``streaming``: incremental versions of the race ingest and of the severity gate.
"""

__version__ = "0.1.0"
