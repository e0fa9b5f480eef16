"""Quality rules for documents and for the hosts that they come from.

Each document is measured and tested by rules. A host's failure rate per rule is drawn towards the rate of all
hosts by a beta prior fitted to them, so that a few bad pages don't condemn a small host. On a host that still
fails too often, documents have to meet the rules' strict limits; elsewhere only the base rules count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.rows import saved

#: Share of a host's documents that may fail a rule, after shrinking.
HOST_LIMIT = 0.5
#: Bounds of the prior's weight, in documents.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1e4
#: Rules by which hosts are judged. On a failing host, a document that breaks the rule itself goes.
RULES = {
    "few_words": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "long_words": "word_chars > 12 * n_words",
}


def _repeat_words(words: Column, windows: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    ``windows`` holds the hashes of all windows in text order. Sorting them with their places brings equal ones
    together, so the work stays near the text's length however often it repeats itself.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(sorted_: Column) -> Column:
        equal = F.filter(
            sorted_,
            lambda x, i: (x["h"] == F.get(sorted_, i - 1)["h"]) | (x["h"] == F.get(sorted_, i + 1)["h"]),
        )
        return F.array_sort(F.transform(equal, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        step = lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last"))
        return F.aggregate(at, start, step, lambda a: a["n"])

    # A one-element array binds the sorted windows to a name, so that they are made once.
    found = F.transform(F.array(placed), lambda s: covered(places(s)))[0]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(found)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts that the rules use, one row per document.

    Words are runs of characters other than ASCII white space. A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hosts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(host_col).alias("host"), text.alias("text"))
    worded = hosts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("words")
    window = lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    windows = F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    counted = worded.select(
        "doc_id",
        "host",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    return counted.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: its documents, and for each rule the shrunk failure rate and whether it is too high.

    The prior has the failure rate of all documents as its mean. Its weight follows from how far the hosts' rates lie apart
    beyond what chance makes of so few documents each (method of moments, hosts weighted by size); if they don't, or if no
    host has a second document to tell by, hosts are drawn almost wholly to the mean. Hosts without a name are judged as one.
    """
    fails = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()]
    hosts = measured.groupBy("host").agg(F.count("*").alias("host_docs"), *fails)
    size = F.col("host_docs").cast("double")
    seen = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum(size).alias("docs"),
        F.sum(size * size).alias("squares"),
        *[F.sum(name).alias(name) for name in RULES],
        *[F.sum(F.col(name) * F.col(name) / size).alias(f"{name}_squares") for name in RULES],
    ).first()
    docs = seen["docs"] or 1.0
    by_chance = seen["hosts"] - 1
    room = docs - (seen["squares"] or 0.0) / docs - by_chance
    columns = []
    for name in RULES:
        mean = (seen[name] or 0) / docs
        alike = 0.0
        if 0 < mean < 1 and room > 1e-9 * docs:
            spread = (seen[f"{name}_squares"] - docs * mean * mean) / (mean * (1 - mean))
            alike = (spread - by_chance) / room
        weight = min(max(1 / alike - 1, LEAST_WEIGHT), MOST_WEIGHT) if alike > 0 else MOST_WEIGHT
        rate = (F.col(name) + F.lit(mean * weight)) / (F.col("host_docs") + F.lit(weight))
        columns += [rate.alias(f"{name}_rate"), (rate > host_limit).alias(f"{name}_high")]
    return hosts.select("host", "host_docs", *columns)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and ``failing_host_rules``.

    Only counts are stored and joined, never texts. Repeated rows each keep their row; other columns are ignored.
    """
    measured = saved(measure(docs, id_col, text_col, host_col), "measured-documents")
    hosts = host_verdicts(measured)
    base_failed = F.expr(f"{RULES['few_words']} OR {RULES['repetitive']}")
    broken = F.array_compact(
        F.array(*[F.when(F.col(f"{name}_high") & F.expr(rule), F.lit(name)) for name, rule in RULES.items()])
    )
    joined = measured.join(hosts.withColumnRenamed("host", "host_"), F.col("host").eqNullSafe(F.col("host_")))
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(broken) == 0)).alias("kept"),
        broken.alias("failing_host_rules"),
    )
