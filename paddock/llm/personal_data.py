"""Personal data in texts: sure patterns, and doubtful candidates chosen by boosted trees.

Sure patterns (with their checksums and ranges) always count. Wider generators propose further spans, which may overlap. A candidate is
described by its format and by the words before it; gradient-boosted trees learn from labelled examples how likely such a description
is to be personal data. Those above a threshold set for precision are added.

All of it runs on built-in functions. Patterns never try a run of characters twice, and a text is searched in pieces that no span can
reach across, so a long text takes no more time for each character than a short one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.personal_data_examples import labelled_examples
from paddock.llm.rows import saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"

#: Sure patterns, leftmost and without overlap. Each starts where its run of characters starts or the last match ended.
SURE = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators with high recall: spelled-out addresses, long addresses, card-like numbers, and numbers without a country.
DOUBTFUL = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++\x20?[(\[]\x20?at\x20?[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20\.\x20|\x20?[(\[]\x20?dot\x20?[)\]]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-])?\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: A text without these signs has no match of the kind, which is quicker to see.
_NEEDS = {"email": r"@|[(\[]\x20?at\x20?[)\]]", "ip": r"[0-9]\.[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f]", "card": "[0-9]", "phone": "[0-9]"}
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_CONTEXT = r"(?i)(?:mail|contact|address|host|server|card|visa|account|phone|tel|call|fax|mobile)[^\p{L}]{0,4}$"
#: Yes-or-no features, as bits of a candidate's description after two bits for its kind.
FEATURES = ("context", "brackets", "dashes", "spaces", "dots", "in_word", "line_start", "well_formed")
PRECISION = 0.95


#: A piece of text: some thousand characters and what follows up to a sign that no span has, or to the space between two words.
PIECE_CHARS = 4000
_PIECE = rf"""(?s).{{1,{PIECE_CHARS}}}(?:.*?(?:[\n\t,;!?"']|[A-Za-z](?=\x20[A-Za-z0-9])|[0-9](?=\x20[A-Za-z]))|.*)"""
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(text: Column) -> Column:
    """``array<struct<text, before, at>>``: pieces with the characters before them and their places."""
    found = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))
    zero = F.struct(F.lit(0).alias("end"), F.lit("").alias("last"), F.array().cast("array<struct<text:string,before:string,at:int>>").alias("done"))

    def add(state: Column, piece: Column) -> Column:
        new = F.struct(piece.alias("text"), state["last"].alias("before"), state["end"].alias("at"))
        return F.struct(
            (state["end"] + F.length(piece)).alias("end"), F.right(piece, F.lit(24)).alias("last"), F.concat(state["done"], F.array(new)).alias("done")
        )

    return F.aggregate(found, zero, add, lambda state: state["done"])


def _spans(piece: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` with ``start`` and ``end`` in the piece's code points and the last characters ``before`` each."""
    text = piece["text"]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(matches.alias("match"), F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("gap"))
    shape = "array<struct<start:int,kind:int,end:int,match:string,before:string>>"
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        earlier = F.when(state["at"] == 0, F.concat(piece["before"], part["gap"])).otherwise(part["gap"])
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            part["match"].alias("match"),
            F.right(earlier, F.lit(24)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    found = F.aggregate(parts, zero, add, lambda state: state["found"])
    return F.when(text.rlike(_NEEDS[kind]), found).otherwise(F.array().cast(shape))


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["match"], "[^0-9]", "")
    return (
        F.when(span["kind"] == 1, span["match"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(span["kind"] == 2, F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == 3, F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _well_formed(span: Column) -> Column:
    """A domain ends in letters, an IPv6 address has a longer group, a card's checksum holds, and area codes start with 2 to 9."""
    match = span["match"]
    return (
        F.when(span["kind"] == 0, match.rlike(r"[^A-Za-z0-9-][A-Za-z]{2,}$"))
        .when(span["kind"] == 1, match.rlike("[0-9A-Fa-f]{3}"))
        .when(span["kind"] == 2, F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", "")))
        .otherwise(match.rlike(r"[2-9][0-9]{2}\)?[\x20.-]{1,2}[2-9][0-9]{2}[\x20.-][0-9]{4}$"))
    )


def _description(span: Column) -> Column:
    """Kind and features of a candidate as one number below ``4 * 2 ** len(FEATURES)``."""
    match, before = span["match"], span["before"]
    marks = [
        before.rlike(_CONTEXT),
        match.rlike(r"[(\[]"),
        match.contains("-"),
        match.contains(" "),
        match.contains("."),
        before.rlike(r"[\p{L}_=/#]$"),
        (before == "") | before.endswith("\n"),
        _well_formed(span),
    ]
    total = span["kind"]
    for i, mark in enumerate(marks):
        total = total + F.when(mark, 4 << i).otherwise(0)
    return total


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _plain(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))


def _proposed(rows: DataFrame) -> DataFrame:
    """``rows`` (with a column ``text``) and ``pieces``: each with its place, text, ``sure`` spans and ``doubtful`` candidates."""
    described = lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), _description(s).alias("description")
    )

    def search(piece: Column) -> Column:
        sure = F.filter(F.concat(*[_spans(piece, kind, p) for kind, p in SURE.items()]), _valid)
        doubtful = F.concat(*[_spans(piece, kind, p) for kind, p in DOUBTFUL.items()])
        return F.struct(
            piece["at"].alias("at"),
            piece["text"].alias("text"),
            F.array_sort(F.transform(sure, _plain)).alias("sure"),
            F.transform(doubtful, described).alias("doubtful"),
        )

    return rows.select("*", F.transform(_pieces(F.col("text")), search).alias("pieces"))


def _in_text(spans: Callable[[Column], Column]) -> Column:
    """The spans that ``spans`` gives for each piece, with their places in the whole text."""

    def moved(piece: Column) -> Column:
        place = lambda s: F.struct((s["start"] + piece["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + piece["at"]).alias("end"))
        return F.transform(spans(piece), place)

    return F.flatten(F.transform("pieces", moved)).cast(_SPAN)


@dataclass
class CandidateModel:
    """Descriptions of candidates that count as personal data; at most ``4 * 2 ** len(FEATURES)``."""

    accepted: list[int]


def fit_candidates(spark: SparkSession, precision: float = PRECISION) -> CandidateModel:
    """Boost trees on the labelled examples, counted by description, and set the threshold that reaches ``precision``."""
    examples = spark.createDataFrame(labelled_examples(), "text string, kind string, label int")
    each = _proposed(examples).select("kind", "label", F.explode(F.flatten("pieces.doubtful")).alias("c"))
    each = each.where(F.get(F.array(*map(F.lit, KINDS)), "c.kind") == F.col("kind"))
    counted = each.groupBy(F.col("c.description").alias("description"), F.col("label").cast("double").alias("label"))
    bits = [F.expr(f"cast(description % 4 = {k} AS double)").alias(f"kind_{k}") for k in range(4)]
    bits += [F.expr(f"cast((description & {4 << i}) > 0 AS double)").alias(name) for i, name in enumerate(FEATURES)]
    table = counted.agg(F.count("*").cast("double").alias("n")).select("*", *bits)
    names = [f"kind_{k}" for k in range(4)] + list(FEATURES)
    table = saved(VectorAssembler(inputCols=names, outputCol="features").transform(table).coalesce(1), "candidate-counts")
    trees = GBTClassifier(weightCol="n", maxIter=8, maxDepth=3, stepSize=0.3, seed=5).fit(table)
    chance = vector_to_array("probability")[1].alias("p")
    groups: dict[float, list] = {}
    for r in trees.transform(table).select("label", "n", chance).collect():
        groups.setdefault(r.p, []).append(r)
    least, right, total = 2.0, 0.0, 0.0
    for p in sorted(groups, reverse=True):
        right += sum(r.n for r in groups[p] if r.label)
        total += sum(r.n for r in groups[p])
        if right < precision * total:
            break
        least = p
    # Texts have more descriptions than the examples.
    every = spark.range(4 << len(FEATURES)).select(F.col("id").cast("int").alias("description")).select("*", *bits)
    every = trees.transform(VectorAssembler(inputCols=names, outputCol="features").transform(every))
    return CandidateModel(sorted(r.description for r in every.select("description", chance).collect() if r.p >= least))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``sure`` and ``spans``, arrays of ``start, kind, end`` in text order.

    ``spans`` holds the sure ones and the accepted candidates that overlap none of them, nor an accepted one before.
    Positions count code points and ends are exclusive. Repeated rows keep their rows; other columns are ignored.
    """
    model = fit_candidates(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    chosen = _in_text(lambda piece: _chosen(piece, model))
    return _proposed(rows).select("doc_id", _in_text(lambda piece: piece["sure"]).alias("sure"), chosen.alias("spans"))


def _chosen(piece: Column, model: CandidateModel) -> Column:
    """The sure spans of a piece and the candidates that ``model`` adds, in text order."""
    added = F.filter(piece["doubtful"], lambda c: c["description"].isin(model.accepted) & ~_overlaps(c, piece["sure"]))
    first = lambda some: F.filter(some, lambda c: ~F.exists(some, lambda o: (o < c) & (o["end"] > c["start"])))
    return F.array_sort(F.concat(piece["sure"], _bound(F.array_sort(F.transform(added, _plain)), first)))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span in ``text_col`` replaced by its kind in brackets; null texts and other columns stay."""
    rows = docs.select(F.struct("*").alias("document"), F.coalesce(text_col, F.lit("")).alias("text"))
    model = fit_candidates(docs.sparkSession)
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def clean(piece: Column) -> Column:
        text = piece["text"]

        def replace(state: Column, span: Column) -> Column:
            kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            name = F.when(span["start"] >= state["at"], F.get(names, span["kind"])).otherwise("")
            return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["done"], kept, name).alias("done"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
        rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
        return F.aggregate(_chosen(piece, model), start, replace, rest)

    cleaned = F.when(F.col("document")[text_col].isNotNull(), F.array_join(F.transform("pieces", clean), ""))
    columns = [(cleaned if c == text_col else F.col("document")[c]).alias(c) for c in docs.columns]
    return _proposed(rows).select(*columns)
