"""Operators over document texts, against brute force, round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staffrisk.llm import (byte_pairs, language, mixing, near_copies, personal_data, quality_rules, site_quality)
from staffrisk.llm.components import connected_components
from staffrisk.llm.marks import with_mark
from staffrisk.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of to in that is was for with as on be at by this have from or had".split(),
         "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split()}


def prose(rnd, lang="en", n=60):
    extra = ["".join(rnd.choice("abcdefghilmnorstu") for _ in range(rnd.randint(3, 8))) for _ in range(n // 2)]
    return " ".join(rnd.choice(WORDS[lang] if rnd.random() < 0.6 else extra) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in two languages, exact and near copies, and odd rows; columns that clash with results."""
    rnd = random.Random(5)
    texts = [prose(rnd, lang, rnd.randint(30, 200)) for lang in ("en", "de") for _ in range(60)]
    texts += [texts[0], texts[0].upper(), texts[3] + " more", " ".join(texts[4].split()[2:]), texts[70], texts[70] + " mehr"]
    texts += ["a #1\n\na #1\n \n<b> $5\na #1", "", None, " \n\t", "one", "One", "12 34 !!", "x " * 3000, "é" * 50_000]
    rows = [(i, t, "de" if 60 <= i < 120 else "en", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    rows.append(rows[5])
    out = spark.createDataFrame(rows, SCHEMA)
    for name in ("kept", "score", "n_words", "found", "rate", "doc", "of", "component_id"):
        out = out.withColumn(name, F.lit("x"))
    return out


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("words", [4, 5])
def test_near_copies_equal_brute_force(docs, words):
    rows = {r.doc_id: shingles(r.text, words) for r in docs.collect()}
    component = {i: i for i in rows}
    for a, b in combinations(sorted(rows), 2):
        both = len(rows[a] & rows[b])
        if both and 100 * both >= 80 * len(rows[a] | rows[b]):
            old, new = sorted([component[a], component[b]], reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    got = near_copies.near_copies(docs, words=words).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(rows[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)


def test_large_neighbourhoods_are_split_without_losing_links(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, words=4).collect()}
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 1)
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs, words=4).collect()} == whole


def test_one_match_is_enough_when_no_link_may_be_missed(docs):
    few = docs.where("doc_id < 10 or doc_id >= 118")
    usual = {r.doc_id: r.component_id for r in near_copies.near_copies(few).collect()}
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(few, slack=0.8).collect()} == usual


def test_marks_never_miss_an_id(spark):
    ids = spark.range(0, 5000, 7).select(F.col("id").alias("key"))
    rows = with_mark(spark.range(5000).select(F.col("id").alias("key")), "key", ids)
    marked = {r.key for r in rows.where("marked").collect()}
    assert set(range(0, 5000, 7)) <= marked and len(marked) < 730


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_encoding_equals_the_library_and_round_trips(docs):
    import tiktoken

    merges = byte_pairs.Merges.read(byte_pairs.ranks_path())
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN.replace("++", "+").replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                              mergeable_ranks={t: i for i, t in enumerate(merges.tokens)}, special_tokens={})
    encoded = byte_pairs.encode_documents(docs)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encoded.collect():
        assert r.tokens == plain.encode_ordinary(texts[r.doc_id])
    assert {r.doc_id: r.text for r in byte_pairs.decode_documents(encoded).collect()} == texts


def test_merges_that_make_earlier_ones_possible():
    import tiktoken

    rnd = random.Random(2)
    ids = {bytes([b]): b for b in range(256)}
    parts = [b"a", b"b", b"c"]
    while len(ids) < 330:
        new = rnd.choice(parts) + rnd.choice(parts)
        if new not in ids:
            ids[new] = len(ids)
            parts.append(new)
    order = list(range(256, len(ids)))
    rnd.shuffle(order)
    ids = {t: r if r < 256 else order[r - 256] for t, r in ids.items()}
    library = tiktoken.Encoding("x", pat_str=r"\w+", mergeable_ranks=ids, special_tokens={})
    texts = ["".join(rnd.choice("abc") for _ in range(rnd.randint(1, 14))) for _ in range(2000)]
    for text, (_, got) in zip(texts, byte_pairs.Encoder(byte_pairs.Merges.of(ids)).encode(enumerate(texts))):
        assert got.tolist() == library.encode_ordinary(text)


def test_common_words_of_any_length_describe_a_language(spark):
    # Made up for this test: a language whose most common word is long.
    docs = spark.createDataFrame([("aa", "verwaltungsgemeinschaft und " * 3 + "verwaltungsgemeinschaft")], "lang string, text string")
    references = quality_rules.language_references(docs)
    names, _ = word_hashes(b"verwaltungsgemeinschaft und")
    assert set(references.names.tolist()) == set(names.tolist())
    assert references.words[0, :2].tolist() == pytest.approx([4 / 7, 3 / 7]) and references.words[0, -1] == pytest.approx(0)


def test_quality_rules_count_like_brute_force(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.quality_rules(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert r.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_short_texts_without_common_words_are_rejected(docs, spark):
    rnd = random.Random(8)  # the junk is made up: letters as in prose, but no word twice
    junk = [" ".join("".join(rnd.choice("abcdefghilmnorstu") for _ in range(rnd.randint(3, 8))) for _ in range(n))
            for n in (60, 90, 120, 150, 190)]
    both = docs.where("doc_id < 120").select("doc_id", "text", "lang").union(
        spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate(junk)], "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in quality_rules.quality_rules(both).collect()}
    assert not any(got[1000 + i].base_failed or got[1000 + i].kept for i in range(len(junk)))
    assert all(got[i].kept for i in range(120))


def test_distance_of_distributions():
    p, q = np.array([[1.0, 0.0]]), np.array([[0.0, 1.0]])
    assert quality_rules.jensen_shannon(p, p)[0] == pytest.approx(0, abs=1e-6)
    assert quality_rules.jensen_shannon(p, q)[0] == pytest.approx(1)


def test_languages_of_held_out_documents(docs):
    labels = {r.doc_id: (r.text, r.lang) for r in docs.collect()}
    held = right = 0
    for r in language.identify_languages(docs).collect():
        text, lang = labels[r.doc_id]
        assert 0 <= r.score <= 1
        if not any(map(str.isalpha, text or "")):
            assert r.lang_pred == "und"
        elif r.held_out and r.doc_id < 120:
            held, right = held + 1, right + (r.lang_pred == lang)
    assert held > 10 and right >= 0.9 * held


def test_copies_of_a_text_count_once_in_the_training_samples(spark, monkeypatch):
    rnd = random.Random(6)
    texts = [(prose(rnd, lang) + f" call {i} {i}", lang) for lang in ("en", "de") for i in range(10, 50)]
    docs = spark.createDataFrame([(i, t, lang, "s1", 0) for i, (t, lang) in enumerate(texts + texts[:1] * 500)], SCHEMA)
    sizes = []
    for module in (language, personal_data):
        monkeypatch.setattr(module, "SAMPLE_ROWS", 40)
        monkeypatch.setattr(module, "map_rows", lambda df, *_, f=module.map_rows: (
            sizes.append([r.text for r in df.select("text").collect()]), f(df, *_))[1])
    language.fit_language_model(docs)
    personal_data.fit_field(docs)
    assert len(sizes) == 2 and all(10 < len(found) == len(set(found)) <= 40 for found in sizes)


def test_personal_data_patterns_and_similar_text(spark):
    # Contact details made up for the test.
    text = ("Call +1 (555) 010-7713 today, later (555) 010-7713, not 1234567890. Mail ann.b@example.org from "
            "10.0.0.255 or 10.0.0.256. Pay with 4111 1111 1111 1111, not 4111 1111 1111 1112.")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 1, 1)
    found = [(kind, text[int(a) : int(b)]) for kind, a, b in (s.split(":") for s in got[1].spans.split(","))]
    assert ("phone", "+1 (555) 010-7713") in found and ("email", "ann.b@example.org") in found
    assert ("ip", "10.0.0.255") in found and ("card", "4111 1111 1111 1111") in found
    assert "1234567890" not in [t for _, t in found]
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_the_field_carries_a_label_to_similar_text():
    field = personal_data.SkipChainField(np.zeros((len(personal_data.form("")), 5)), np.zeros((5, 5)))
    text = "Call +1 (555) 010-7713 today, later (555) 010-7713, not 020 30 4050."  # made up
    fixed, spans = field.spans(text)
    assert [text[a:b] for _, a, b in fixed] == ["+1 (555) 010-7713"]
    assert [text[a:b] for _, a, b in spans] == ["+1 (555) 010-7713", "(555) 010-7713"]


def test_the_field_judges_texts_without_any_fixed_pattern():
    forms = np.zeros((len(personal_data.form("")), 5))
    forms[0, :4] = 3  # a field to which every candidate looks like personal data
    field = personal_data.SkipChainField(forms, np.zeros((5, 5)))
    for text, found in (("Call (555) 010-7713 today.", "(555) 010-7713"), ("Ask ann (at) example today.", "ann (at) example")):
        fixed, spans = field.spans(text)  # made-up contact details
        assert fixed == [] and [text[a:b] for _, a, b in spans] == [found]
    assert field.spans("nothing here") == ([], [])


def test_texts_with_very_many_numbers():
    """Takes seconds; work that grew with the square of the text would take hours. The numbers are made up."""
    field = personal_data.SkipChainField(np.zeros((len(personal_data.form("")), 5)), np.zeros((5, 5)))
    fixed, spans = field.spans("020 3040 5070, " * 50_000 + "ann@example.org")
    assert [kind for kind, _, _ in fixed] == [0] and len(spans) >= 1


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(1 + id % 40 as int))").alias("text"),
        F.expr("case when id % 10 < 4 then 'a' when id % 10 < 9 then 'b' end").alias("source"))
    got = mixing.mixture_sizes(docs)
    rows = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    total = sum(r.source_size for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(1.5 * total)
    for r in rows:
        assert r.target <= 2 * r.source_size + 1e-6 and r.taken == pytest.approx(r.target, rel=0.1)
    assert got.where("taken > 2 * size").count() == 0
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.n_words("text"))).first()[0] == sum(r.taken for r in rows)


@pytest.mark.parametrize("doc_id", ["null", "7"])
def test_mix_of_rows_without_own_ids_comes_near_its_targets(spark, doc_id):
    docs = spark.range(6000).selectExpr(f"cast({doc_id} as bigint) as doc_id", "concat('w ', id) as text", "concat('s', id % 3) as source")
    for r in mixing.mixture_sizes(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.1)


def test_site_evidence_is_shrunk_and_separates_quality(docs, spark):
    junk = spark.createDataFrame([(1000 + i, "### $$$ %%% " * 40, "en", "s1", 0) for i in range(40)], SCHEMA)
    both = docs.select(*junk.columns).union(junk)
    labels = both.where("length(text) > 100").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    got = {r.doc_id: r for r in site_quality.site_quality(both, labels).collect()}
    assert not any(got[1000 + i].kept for i in range(40)) and sum(got[i].kept for i in range(120)) >= 115
    assert all(0 < r.site_rate < 1 and 0 <= r.quality <= 1 for r in got.values())


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_copies.near_copies(none), byte_pairs.encoding_digests(none), quality_rules.quality_rules(none),
                   personal_data.find_personal_data(none), mixing.mixture_sizes(none), mixing.mix_sources(none),
                   language.identify_languages(none), site_quality.site_quality(none, labels)):
        assert result.count() == 0


def test_language_stage_drops_unknown_languages_only_if_it_knows_any(docs, spark):
    plain = docs.where("doc_id < 120").select(*SCHEMA.replace(",", "").split()[::2])
    other = spark.createDataFrame([(1000, "сегодня хорошая погода и мы идём гулять " * 5, None, "s1", 0),
                                   (1001, "12 34 !!", None, "s1", 0)], SCHEMA)
    both = plain.union(other)
    stage = corpus_pipeline.keep_known_languages
    assert {r.doc_id for r in stage(spark, both, "").collect()} == set(range(120))
    unlabelled = both.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in stage(spark, unlabelled, "").collect()} == {*range(120), 1000}


def test_one_row_of_each_group_of_copies_stays_whatever_its_id(spark):
    rnd = random.Random(4)
    a, b, c, d = (prose(rnd) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (5, c), (3, c), (5, d), (None, c)]
    docs = spark.createDataFrame([(i, t, "en", "s1", 0) for i, t in rows], SCHEMA)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in got.collect()) == sorted([(a, 1), (b, None), (c, 3), (d, 5)])


def test_pipeline_stages_keep_columns_and_act(docs, spark):
    at = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, at, "")
        assert after.columns == at.columns, name
        if name == "language":
            assert after.where("text is null or text = ''").count() == 0
        at = corpus_pipeline.materialize(after)
    assert corpus_pipeline.STAGES[-1][1](spark, at, "").count() == at.count() > 0
