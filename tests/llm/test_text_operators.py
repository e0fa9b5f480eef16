"""Text operators against libraries, plain Python versions and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import duckdb_bpe, exact_dedup, host_rules, jaccard_join, language_id, ordinal_quality, packing
from paddock.llm import personal_data, rows, token_counts, wavelet_tokens
from paddock.llm.components import connected_components
from paddock.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, kept string"
WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing about rain and sun".split()


def _prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


# Made up for the tests: nulls, empty and odd texts, copies, a repeated row, a long text, and names that clash.
TEXTS = [
    None,
    "",
    " \n\t ",
    "One",
    "Don't  stop.\n\nNow, é́ñ　日本語 <|endoftext|> x",
    _prose(1, 300),
    _prose(1, 300).upper(),
    _prose(1, 300).replace("rain", "snow", 1),
    _prose(2, 60),
    _prose(2, 60),
    _prose(3, 20_000),
    "a" * 700,
    "mail bob.1@mail.example.com or +1 (202) 555-0143 4111111111111111 from 10.0.0.256 and 10.0.0.25",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "host", 0, "x", "y") for i, t in enumerate(TEXTS)]
    rows += [rows[8], (None, "no id", None, None, None, None, None)]
    path = fresh_path(spark, "test-documents")
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    path = fresh_path(spark, "test-empty")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_the_library(docs, empty):
    found = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), 100).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        text = TEXTS[r.doc_id] if r.doc_id is not None else "no id"
        n = len(library_ids("word_bpe_49k.json", text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(empty, tokenizer("word_bpe_49k.json"), 100).count() == 0


def test_token_files_give_ids_places_and_occurrences(spark, docs, empty):
    path = fresh_path(spark, "test-tokens")
    wavelet_tokens.write_token_blocks(docs, tokenizer("word_bpe_49k.json"), 1, path)
    found = sorted(wavelet_tokens.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted([*range(len(TEXTS)), 8])]
    start = 0
    for r in found:
        ids = library_ids("word_bpe_49k.json", TEXTS[r.doc_id] if r.doc_id is not None else "no id") + [1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    wanted = library_ids("word_bpe_49k.json", "birds")[0]
    places = {(r.doc_id, r.place) for r in wavelet_tokens.find_token(spark, path, wanted).collect()}
    assert places == {(i, k) for i, t in enumerate(TEXTS) for k, x in enumerate(library_ids("word_bpe_49k.json", t)) if x == wanted}
    nothing = fresh_path(spark, "test-tokens")
    wavelet_tokens.write_token_blocks(empty, tokenizer("word_bpe_49k.json"), 1, nothing)
    assert wavelet_tokens.read_documents(spark, nothing).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(4).integers(0, 37, 500)
    matrix = wavelet_tokens.WaveletMatrix.build(ids, 6)
    assert matrix.ids().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(500)] == ids.tolist()
    for value in (0, 5, 36, 40, 99):
        assert matrix.places(value).tolist() == np.flatnonzero(ids == value).tolist()
        assert [matrix.rank(value, end) for end in (0, 7, 500)] == [int((ids[:end] == value).sum()) for end in (0, 7, 500)]


def test_packing_places_every_id_once(docs, empty):
    pieces = packing.pack_documents(docs.where("doc_id <> 8"), tokenizer("byte_bpe_50k.json"), 0).collect()
    sequences: dict[int, list] = {}
    for doc in {r.doc_id for r in pieces}:
        ids = library_ids("byte_bpe_50k.json", TEXTS[doc]) + [0]
        own = sorted((r for r in pieces if r.doc_id == doc), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        assert all(r.ids_crc32 == crc(ids[r.start : r.start + r.length]) for r in own)
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append(r)
    assert len({r.doc_id for r in pieces}) == len(TEXTS) - 1
    not_full = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert len({(r.context_size, r.step_group) for r in own}) == 1
        not_full += sum(r.length for r in own) != own[0].context_size
    assert not_full <= 2  # one for each task
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json"), 0).count() == 0


def test_recursive_bpe_equals_the_library_and_decodes(docs, empty):
    import tiktoken

    ranks = duckdb_bpe.read_ranks(tokenizer("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=duckdb_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for r in duckdb_bpe.encode_and_decode(docs.where("doc_id is not null"), tokenizer("byte_bpe_multi_50k.tiktoken")).collect():
        text = TEXTS[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids)).encode()))
        assert r.decoded_sha256 == sha(text.encode())
    assert duckdb_bpe.encode_and_decode(empty, tokenizer("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_equal_texts_keep_the_largest_id_once(docs, empty):
    found = exact_dedup.find_copies(docs).collect()
    by_id = {r.doc_id: r for r in found}
    assert {i: by_id[i].keep_id for i in (0, 1, 2, 5, 6, 7, 8, 9)} == {0: 1, 1: 1, 2: 2, 5: 6, 6: 6, 7: 7, 8: 9, 9: 9}
    assert by_id[9].group_size == 3 and by_id[6].kept and not by_id[5].kept
    assert sum(r.kept for r in found) == len({(t or "").lower() for t in TEXTS}) + 1
    assert by_id[6].text_sha256 == hashlib.sha256(TEXTS[5].lower().encode()).hexdigest()
    assert exact_dedup.find_copies(empty).count() == 0


def test_directory_doubles_until_buckets_fit():
    directory = exact_dedup.bucket_directory({0: 5, 1: 5, 2: 1, 7: 30}, capacity=10, bits=3)
    assert directory == [0, 0, 1, 1, 2, 2, 3, 4]  # the last can't be split further


def test_entries_are_found_through_the_directory(spark):
    path, n = fresh_path(spark, "test-index"), 40
    texts = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    exact_dedup.build_index(texts, path, capacity=4)
    keyed = texts.select(
        F.col("doc_id").alias("_row_number"), "doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")
    )
    found = exact_dedup.look_up(spark, keyed, path)
    assert any("/directory/" in name for name in found.inputFiles())
    assert sorted(r.keep_id for r in found.collect()) == [*range(n)]
    assert spark.read.parquet(f"{path}/entries").select("bucket").distinct().count() > 4


def test_only_ascii_is_lowered(spark):
    df = spark.createDataFrame([("ÀÉ Straße ABC Σ",), ("ABC é",), ("İI",)], "t string")
    assert [r[0] for r in df.select(exact_dedup.lower_ascii(F.col("t"))).collect()] == ["ÀÉ straße abc Σ", "abc é", "İi"]


def test_document_counts_equal_plain_counts(spark, docs, empty):
    extra = [(50, "x y z w x y z\n x y\n\nx y\n x y", "h"), (51, "a b a b a b #$ <|>", "h")]
    rows = docs.select("doc_id", "text", "source").union(spark.createDataFrame(extra, "a long, b string, c string"))
    texts = {**dict(enumerate(TEXTS)), **{i: t for i, t, _ in extra}, None: "no id"}
    for r in host_rules.judge(rows).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
    assert host_rules.judge(empty).count() == 0


def test_a_failing_host_loses_only_documents_that_break_the_rule(spark):
    noisy, clean = _prose(5, 80) + " " + "#" * 30, " ".join(f"w{i}" for i in range(80))
    rows = [(i, clean + " #" * 20 if i < 90 else clean, "bad") for i in range(100)]
    rows += [(100 + i, clean + (" #" * 20 if i == 0 else ""), "good") for i in range(100)]
    kept = {r.doc_id for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect() if r.kept}
    assert noisy and kept == set(range(90, 200))


@pytest.mark.parametrize(
    "hosts, failing",
    [
        ([(1, 1)] * 30 + [(1, 0)] * 70, set()),
        ([(50, 45)] + [(50, 2)] * 19 + [(1, 1)] * 20 + [(1, 0)] * 180, {0}),
        ([(40, 30)], {0}),
        ([(40, 0), (3, 0)], set()),
        ([(5, 5), (1, 1)], {0, 1}),
    ],
)
def test_one_bad_page_condemns_no_host(spark, hosts, failing):
    # Each host is given by its documents and how many of them have too few words.
    rows = spark.createDataFrame([(h, n, bad) for h, (n, bad) in enumerate(hosts)], "host long, n long, bad long")
    pages = rows.selectExpr("host", "bad", "explode(sequence(1, n)) AS page")
    counts = [f"0 AS {name}" for name in ("n_repeat_words", "n_symbols", "n_dup_lines", "n_lines", "word_chars")]
    verdicts = host_rules.host_verdicts(pages.selectExpr("host", "if(page <= bad, 40, 90) AS n_words", *counts)).collect()
    assert {r.host for r in verdicts if r.few_words_high} == failing and len(verdicts) == len(hosts)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_those_of_all_pairs(spark, words, percent):
    # Made-up texts: a few originals with more and more words changed, copies of copies, common passages and short texts.
    rng = np.random.default_rng(words)
    passage, texts = _prose(9, 40), [_prose(100 + i, int(n)) for i, n in enumerate(rng.integers(1, 120, 40))]
    vocabulary = [f"w{i}" for i in range(400)]
    texts += [" ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(1, 300, 40)]
    for _ in range(160):
        changed = texts[rng.integers(len(texts))].split()
        for at in rng.integers(0, len(changed), rng.integers(0, 4)):
            changed[at] = str(rng.choice(vocabulary))
        texts.append(" ".join(changed) + (f" {passage}" if rng.random() < 0.1 else ""))

    def shingles(text):
        parts = text.lower().split()
        return {tuple(parts[i : i + words]) for i in range(max(len(parts) - words + 1, 1))}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    path = fresh_path(spark, "test-near-copies")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    found = jaccard_join.similar_groups(spark.read.parquet(path), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert 1 < len(set(group)) < len(texts)


def test_similar_groups_follow_links(spark, docs, empty):
    found = {r.doc_id: r for r in jaccard_join.similar_groups(docs, words=3, percent=90).where("doc_id is not null").collect()}
    groups = {i: found[i].component_id for i in range(len(TEXTS))}
    assert groups == {i: {6: 5, 7: 5, 9: 8}.get(i, i) for i in range(len(TEXTS))}
    assert [found[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert jaccard_join.similar_groups(empty).count() == 0


def test_near_copies_far_from_each_other_are_one_group(spark):
    base = [f"word{i}" for i in range(200)]
    rows = [(1000, " ".join(base))]
    for i in range(60):  # each changes other words, so two of them are further apart than either from the base
        rows.append((i, " ".join(f"x{i}" if k in (3 * i + 1, 199 - 3 * i, (7 * i) % 200) else w for k, w in enumerate(base))))
    path = fresh_path(spark, "test-near")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    found = jaccard_join.similar_groups(spark.read.parquet(path), words=3, percent=90)
    assert {r.component_id for r in found.collect()} == {0}


@pytest.fixture
def many_files(spark):
    """Ten different texts, three copies of each, in 30 files."""
    path = fresh_path(spark, "test-files")
    rows = [(i, f"{_prose(100 + i % 10, 40)} {i % 10}") for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(30, "doc_id").write.parquet(path)
    yield spark.read.parquet(path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("stage", [corpus_pipeline.one_of_equal_texts, corpus_pipeline.one_of_similar_texts])
def test_judged_rows_are_dropped_however_files_are_dealt(spark, many_files, stage):
    kept = stage(spark, many_files, "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")  # from now on, each file is a partition of its own
    assert sorted(r.doc_id % 10 for r in kept.collect()) == [*range(10)]


def test_rows_in_files_are_numbered_without_a_copy(spark, many_files, monkeypatch):
    monkeypatch.setattr(rows, "numbered", None)
    found = rows.numbered_in_files(many_files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    first = {r.doc_id: r[rows.ROW] for r in found.collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    assert first == {r.doc_id: r[rows.ROW] for r in found.collect()} and len({*first.values()}) == 30


def test_rows_from_no_file_are_numbered_too(spark):
    found = rows.numbered_in_files(spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")).collect()
    assert len({r[rows.ROW] for r in found}) == 2


def test_only_texts_of_pairs_are_compared_in_python(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    texts = spark.createDataFrame([(1, "a b c d"), (2, "A b c d"), (3, "e f g h"), (4, "a b c d")], f"{rows.ROW} long, text string")
    links = jaccard_join._linked(pairs, texts, 3, 90)
    assert links._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    assert [tuple(r) for r in links.collect()] == [(1, 2)]


def test_similar_groups_hold_however_files_are_dealt(spark, many_files, monkeypatch):
    sizes, save = itertools.chain(["8k"], itertools.repeat("128m")), jaccard_join.saved

    def saved(df, purpose):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        return save(df, purpose)

    monkeypatch.setattr(jaccard_join, "saved", saved)
    found = jaccard_join.similar_groups(many_files, words=3, percent=90).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i % 10) for i in range(30)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_personal_data_is_found_and_redacted(docs, empty):
    text = TEXTS[12]
    spans = {r.doc_id: [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in r.sure] for r in personal_data.find_personal_data(docs).where("doc_id = 12").collect()}
    # The phone pattern runs on into the card number and fails, as does the card pattern: candidates are for those.
    assert spans[12] == [("email", "bob.1@mail.example.com"), ("ip", "10.0.0.25")]
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert "[email]" in clean[12].text and "bob.1" not in clean[12].text
    assert clean[0].text is None and clean[5].text == TEXTS[5] and clean[5].kept == "y"
    assert personal_data.find_personal_data(empty).count() == 0


def test_candidates_that_sure_patterns_miss_are_added(spark):
    # Made up for the test: a value, whether it is personal data, and words around it.
    cases = [
        ("ann.lee (at) sample (dot) com", True, "Please write to {}. Thanks"),
        ("tom[at]sample.net", True, "ask {} about it"),
        ("2001:db8:1:2:3:4:5:6", True, "came from {} at night"),
        ("4012 8888 8888 1881", True, "paid by {} 12/27 in full"),
        ("(303) 555-0188", True, "you can reach us, {}, all day"),
        ("303-555-0188", True, "or {} at home"),
        ("doors (at) 8.15", False, "see {} tonight"),
        ("01:02:03:04:05:06:07:08", False, "the key {} is shown"),
        ("4012 8888 8888 1882", False, "the code {} is shown"),
        ("100-300-5000", False, "sizes {} are sold"),
    ]
    texts = [text.format(value) for value, _, text in cases]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).collect()
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows}
    assert found == {i: [v] if personal else [] for i, (v, personal, _) in enumerate(cases)}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "Please write to [email]. Thanks" and clean[2] == "came from [ip] at night"


def test_languages_are_told_apart(spark, docs, empty):
    # Invented words with the letters that two made-up languages prefer.
    draw = np.random.default_rng(9)
    make = lambda letters: " ".join("".join(draw.choice(list(letters), 5)) for _ in range(80))
    rows = [(make("abcdeo"), "aa") for _ in range(60)] + [(make("xyzwué"), "bb") for _ in range(60)]
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(1, make("abcdeo")), (2, make("xyzwué").upper()), (3, None), (4, "12 ?!"), (5, "жщю " * 100)]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(tests, "doc_id long, text string"), models).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert [found[i].accepted for i in (1, 2, 3, 4, 5)] == [True, True, False, False, False]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify(empty, language_id.fit(empty)).count() == 0


def test_grades_are_learned_in_order(spark, docs, empty):
    rows = [(_prose(i, 40) + {0: " vile", 1: " dull", 2: ""}[i % 3], i % 3) for i in range(600)]
    model = ordinal_quality.fit(spark.createDataFrame(rows, "text string, grade int"))
    assert (np.diff(model.thresholds) > 0).all()
    new = [(i, _prose(5000 + i, 40) + {0: " vile", 1: " dull", 2: ""}[i % 3]) for i in range(90)]
    found = ordinal_quality.grade(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in found]) > 0.95
    assert ordinal_quality.grade(docs, model).count() == len(TEXTS) + 2
    assert ordinal_quality.grade(empty, ordinal_quality.fit(empty.withColumn("grade", F.lit(1)))).count() == 0


def test_every_word_is_a_feature():
    def among(word: str, text: str) -> bool:
        alone, found = ordinal_quality.text_features(pa.array([word, text]))
        return set(alone) <= set(found)

    # Made up for the test: words after hyphens, slashes, quotes and underscores, and in scripts of other kinds.
    assert among("idiot", "a stupid-idiot b") and among("idiot", "he/idiot b") and among("idiot", "“so” idiot b")
    assert among("idiot", "an _idiot_ b") and among("학교에", "나는 오늘 학교에 갔다")
    korean = "나는 오늘 아침 일찍 학교에 걸어서 갔다"
    assert [w for w, _ in ordinal_quality._words(korean)] == korean.split()
    assert [w for w, _ in ordinal_quality._words("हिन्दी में")] == ["हिन्दी", "में"]
    assert [w for w, _ in ordinal_quality._words("很好吃")] == ["很好", "好吃", "很好吃"]
    assert ordinal_quality.hash_name("a" * 64 + "b") != ordinal_quality.hash_name("a" * 64 + "c")


def test_pipeline_keeps_clean_documents_and_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found, path = stage(spark, docs, tables), fresh_path(spark, "test-stage")
        assert found.columns == docs.columns
        found.write.parquet(path)
        docs = spark.read.parquet(path)
    assert 0.8 * 200 <= docs.count() <= 200
