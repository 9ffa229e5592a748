"""Operators that judge or convert each text on its own, against brute force and exact round trips."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import decontamination, html_text, language_id, language_model, line_dedup, near_dedup, piece_codec, pii, quality, token_files

SCHEMA = "text string, doc_id long, lang string, ids string"  # 'ids' clashes with names that operators use
ODD = [None, "", "   \n\t ", "a", "x" * 50_000, "the cat " * 6000, "The end.\nThe end.", "é́漢字 \U0001F600 ﬁ", "a  b   c", "\n\n"]


TEXT = "An ordinary sentence about the weather of the coast, the boats in its harbour, the price of fish, and how each of them changes when the wind turns and the sky over the hills goes dark before the evening"


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    parts = ["the", "ing", " ", " ", "  ", "Er", "tion", ".", ",", "\n", "9", "é", "漢", "|", "'s", "#"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(1, 80))) for _ in range(300)]
    rows = [(t, k, ("en", "de", None)[k % 3], "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], ("no id", None, None, None)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_are_those_of_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    found = by_id(piece_codec.round_trip(docs, model("piece_bpe_32k.model")))
    for row in docs.where("doc_id is not null").collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        got = found[row["doc_id"]]
        assert got["n_tokens"] == len(ids)
        assert got["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    texts = piece_codec.decoded(piece_codec.encoded(docs.where("doc_id = 6"), model("piece_bpe_32k.model")), model("piece_bpe_32k.model"))
    assert [r["text"] for r in texts.collect()] == [ODD[6]] * 2


def test_token_files_round_trip(spark, docs, tmp_path):
    library, start = Tokenizer.from_file(model("word_bpe_49k.json")), 0
    path = str(tmp_path / "files")
    token_files.write_token_files(docs.repartition(3), path, model("word_bpe_49k.json"), 1)
    found = sorted(token_files.token_digests(token_files.read_token_files(spark, path)).collect(), key=lambda r: r["start"])
    rows = sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])
    assert len(found) == len(rows)
    for row, got in zip(rows, found):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert tuple(got) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_variable_length_codes_hold_every_size():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()


def test_quality_counts(docs):
    found = by_id(quality.quality_rules(docs, model("piece_bpe_32k.model")))
    for row in docs.where("doc_id is not null").collect():
        text, got = row["text"] or "", found[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        inside = {k + j for k, r in enumerate(runs) if len(runs) < 900 and runs.count(r) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        if len(runs) < 900:
            assert got["n_repeat_words"] == len(inside)
        assert got["base_failed"] == (len(words) < 10 or 100 * got["n_repeat_words"] > 20 * len(words))
        assert not (got["base_failed"] and got["kept"])


def test_texts_that_the_vocabulary_does_not_fit_are_rejected(spark, medium_dir):
    clean = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text", "lang")
    draw, rows = random.Random(6), []
    for k, text in enumerate(r["text"] for r in clean.where("lang = 'en' and length(text) > 1000").orderBy("doc_id").limit(20).collect()):
        # made up for the test: characters that the vocabulary lacks strewn into real text, and random letters
        rows.append((-3 * k - 1, "".join(draw.choice("ꀀꀁꀂ") if draw.random() < 0.03 else c for c in text[:200 if k % 2 else 1000]), "en"))
        rows += [(-3 * k - 2, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz    ", k=200)), "en"), (-3 * k - 3, f"{text[:500]} ꀀ", "en")]
    found = by_id(quality.quality_rules(clean.union(spark.createDataFrame(rows, clean.schema)), model("piece_bpe_32k.model")))
    kept = [sum(found[-3 * k - j]["kept"] for k in range(20)) for j in (1, 2, 3)]
    assert kept[0] <= 2 and kept[1] <= 2 and kept[2] >= 18


def test_script_is_that_of_most_letters():
    assert quality.script(("a" + "я" * 9) * 200) == "CYRILLIC"
    assert quality.script("12 !") == "NONE"


def test_personal_data_spans(spark):
    # invented addresses and numbers; the card and the bank account are the usual documentation examples
    text = "é mail a.b@mail.example.org, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (555) 555-0199, IBAN GB82 WEST 1234 5698 7654 32"
    rows = [(1, text), (2, None), (3, ""), (4, "7" * 60_000), (5, "a" * 60_000), (1, text)]
    found = pii.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = [s.split(":") for s in next(r for r in found if r["doc_id"] == 1)["spans"].split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in spans] == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0199"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert len(found) == 6 and all(r["spans"] == "" for r in found if r["doc_id"] > 1)


@pytest.mark.parametrize("text, spans", [  # all numbers, keys and passwords are made up for this test
    ("Phone: (555) 555-0142 or 030 1234 5678", ["local_phone:(555) 555-0142", "local_phone:030 1234 5678"]),
    ("The parts 555 555 0142 and 13812345678 are in stock", []),
    ("my SSN is 123-45-6789, not 000-45-6789", ["identity:123-45-6789"]),
    ("order 123-45-6789", []),
    ("DNI 12345678Z and DNI 12345678A", ["identity:12345678Z"]),
    ("born 11010519491231002X, not 110105194912310021", ["identity:11010519491231002X"]),
    ("password: hunter2x! and user: someone", ["password:hunter2x!"]),
    ('{"pwd":"correct-horse"}', ["password:correct-horse"]),
    ("-----BEGIN RSA PRIVATE KEY-----", ["secret:-----BEGIN RSA PRIVATE KEY-----"]),
    ("use ghp_" + "a1B2" * 9, ["secret:ghp_" + "a1B2" * 9]),
    ("sum " + "0a" * 20, []),
    ("api_token=" + "0a" * 20, ["secret:" + "0a" * 20]),
])
def test_near_words_and_check_signs_decide(spark, text, spans):
    found = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["found"]
    assert [f"{s['kind']}:{text[s['start']:s['end']]}" for s in found] == spans


def test_many_spans_take_time_in_proportion(spark):
    text = "".join(f"<a{k}@b.example>, " for k in range(16_000))  # made up for this test
    found = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["found"]
    assert [(s["start"], s["end"]) for s in found] == [m.span() for m in re.finditer(r"a[0-9]+@b\.example", text)]


def test_visible_text():
    page = "<title>T</title>Hello <b>big</b> world<p>One<p>Two<br>three<ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>Qty<tr><td>Pear<td>10</table><p style='display:none'>no</p><script>'<p>'</script></div>end"
    assert html_text.visible_text(page) == "Hello big world\n\nOne\n\nTwo\nthree\n\n- a\n- b\n  1. x\n  2. y\n\nName | Qty\nPear | 10\n\nend"
    assert html_text.visible_text(None) is None
    assert html_text.visible_text("") == html_text.visible_text("<p></table></p>") == ""
    assert html_text.visible_text("<div>" * 30_000 + "deep") == "deep"


@pytest.mark.parametrize("page, text", [
    ("<table><tr><form><td>a</td><td>b</td></form></tr></table>", "a | b"),
    ("<form><table><form><tr><td>a</form><tr><td>b</table>c</form>d", "a\nb\n\nc\nd"),
    ("<table><tbody><td>a</td><td>b</td><tr><td>c</tbody></table>", "a | b\nc"),
    ("<table><td>a<td>b</table>", "a | b"),
    ("<table><tr><div><td>a</td></div></tr></table>", "a"),
    ("<table><tbody>x<tr>y<td>a</td><b>z</b></tr></table>", "a\nxyz"),
    ("<table><tr hidden>x<td>a</td></tr><tr><td>b<table><td>c</table></table>", "b\nc"),
    ("<p>a <svg/> b<svg><path/><text>no</text></svg> c", "a b c"),
    ("a <math><mi>x</mi><mspace/><mo>=</mo><mn>1</mn><annotation>no</annotation></math><math/> b", "a x=1 b"),
])
def test_text_in_odd_markup_is_not_lost(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("a<![foo[x]]>b<![ if !x]>c", "abc"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>", "a | b | c\n  | d | e\nf |   | g"),
    ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>", "yes"),
    ("<textarea>box</textarea>", "box"), ("shown<!-- not closed <p>gone", "shown"), ("<ul><li><p>a</li><li><div>b</div></ul>", "- a\n\n- b"),
])
def test_what_is_visible_and_where(page, text):
    assert html_text.visible_text(page) == text


def test_deeply_nested_tables_are_rendered():
    assert html_text.visible_text("<table><tr><td>x" * 5000).split() == ["x"] * 5000
    assert html_text.visible_text("<table><tr><td>x<td>" * 300).count("x") == 300


def test_page_rows_stay(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None)], "page_id long, url string, html string")
    assert sorted((r["page_id"] or 0, r["text"] or "") for r in html_text.page_texts(pages).collect()) == [(0, ""), (1, "a"), (1, "a")]


def test_language_scores(spark, docs):
    held = F.col("doc_id") % 5 == 2
    found = by_id(language_model.score_texts(docs, held, vocabulary=20, head=30))
    tokens = {r["doc_id"]: [*(re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")).encode().split(), None] for r in docs.collect()}
    seen = [t for r in docs.collect() if r["doc_id"] is None or r["doc_id"] % 5 != 2 for t in tokens[r["doc_id"]]]
    count = {t: seen.count(t) if len(seen) < 20_000 else 0 for t in set(seen)}
    tally = dict(zip(*np.unique([str(t) for t in seen], return_counts=True)))
    for doc_id, got in found.items():
        own = [tally.get(str(t), 0) for t in tokens[doc_id]]
        assert got["n_known"] == sum(c > 0 for c in own) and got["train_tokens"] == len(seen)
        assert got["base_score"] == pytest.approx(sum(np.log10((c + 1) / (len(seen) + len(count) + 1)) for c in own))
        assert got["score"] < 0


@pytest.mark.parametrize("words, first", [(3, 511), (1300, 100), (1300, 0)])  # in one choice, and in two
def test_model_is_normalised(words, first):
    fitted, draw = language_model.Model(np.arange(words, 0, -1.0), first), np.random.default_rng(1)
    seen = draw.integers(0, words, 5000)
    fitted.fit(seen, np.stack([seen, seen], axis=1), draw)
    for near in (0, words - 1):
        before = np.full((words, 2), near)
        assert np.exp(fitted.log_probabilities(np.arange(words), before).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_rare_words_are_told_apart_by_context():
    draw = np.random.default_rng(2)
    near = draw.integers(0, 2, 60_000)  # word 0 stands before even words only, word 1 before odd ones
    words = 2 + 2 * draw.integers(0, 200, 60_000) + near
    fitted = language_model.Model(np.bincount(words, minlength=403) + 1.0, first=2)
    fitted.fit(words, np.stack([near, near], axis=1), draw)
    right, wrong = (fitted.log_probabilities(words, np.stack([x, x], axis=1)).mean() for x in (near, 1 - near))
    assert right > np.log(1 / 400) + 0.3 > wrong


def test_neural_score_beats_counts_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    scored = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).where("held_out")
    neural, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert neural > base


def test_languages_of_held_out_documents(spark, medium_dir):
    docs, held = spark.read.parquet(f"{medium_dir}/documents.parquet"), F.col("doc_id") % 5 == 0
    found = language_id.identify_languages(docs, ~held, per_language=60).join(docs.where(held).select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_marks_stay_with_their_letters():
    assert language_id.letters("हिन्दी, 12 É!") == "हिन्दी é" and language_id.letters(" 7 \u0301!") == ""


def test_texts_without_letters_have_no_language(spark, docs):
    found = by_id(language_id.identify_languages(docs, F.lit(True)))
    assert [found[k]["lang_pred"] for k in (0, 1, 2, 9)] == ["und"] * 4
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_large_ids_stay_exact_beside_a_null(spark, docs):
    big = [2**60 + 1, 2**53 + 1, None]
    rows = spark.createDataFrame([(i, f"{TEXT} number {k}", "en", "clash", "clash", "clash") for k, i in enumerate(big)],
                                 "doc_id long, text string, lang string, _doc string, _key string, row string").coalesce(1)
    items = spark.createDataFrame([(1, "no such passage in any of these texts at all")], "item_id long, text string")
    vocabulary = model("piece_bpe_32k.model")
    results = [
        line_dedup.repeated_lines(rows), decontamination.benchmark_leaks(rows, items), piece_codec.round_trip(rows, vocabulary),
        language_model.score_texts(rows, F.lit(False)), near_dedup.near_duplicates(rows), quality.quality_rules(rows, vocabulary),
        pii.personal_data(rows), language_id.identify_languages(rows, F.lit(True)),
    ]
    for found in results:
        assert sorted((r["doc_id"] for r in found.collect()), key=str) == sorted(big, key=str)
    texts = [line_dedup.without_repeated_lines(rows), near_dedup.without_near_duplicates(rows)]  # the three are near copies
    assert [[r["doc_id"] for r in left.collect()] for left in texts] == [[None], [2**53 + 1]]
    for left in (decontamination.without_benchmark_leaks(rows, items), quality.without_low_quality(rows, vocabulary)):
        assert left.columns == rows.columns and sorted((r["doc_id"] for r in left.collect()), key=str) == sorted(big, key=str)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert piece_codec.round_trip(none, model("piece_bpe_32k.model")).count() == 0
    assert quality.quality_rules(none, model("piece_bpe_32k.model")).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert pii.personal_data_report(none).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), model("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
