"""Text operators on small documents made up for the tests, with odd rows: NULL, empty, long and repeated texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.llm import language_model, near_duplicates as near_duplicates_module
from itinera.llm.html_text import Page, extract_text
from itinera.llm.language import fit_languages
from itinera.llm.language_model import score_documents
from itinera.llm.mixing import mix_sources
from itinera.llm.near_duplicates import near_duplicates
from itinera.llm.packing import pack, pack_documents, plan_packing, sequences
from itinera.llm.quality import fit_quality
from itinera.llm.staging import staged
from itinera.llm.tokens import token_pieces
from itinera.llm.toxicity import WindowDistance, fit_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double, ids string"


def prose(seed: int, n: int, words: str = "the river runs past old stone houses while people walk along its banks") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(words.split()) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(k, 60) for k in range(40)]
    texts += [texts[0], texts[0] + " end", None, "", "   ", "one", prose(99, 9000), "!!! 123"]
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", 0.5, "x")
            for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def test_near_duplicates_match_brute_force(docs):
    got = {r.doc_id: r for r in near_duplicates(docs, width=4).collect()}
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    for a, own in sets.items():
        linked = [b for b, other in sets.items() if own and 100 * len(own & other) >= 80 * len(own | other)]
        assert got[a].n_shingles == len(own) and got[a].component_id == min([a, *linked])
    assert got[0].kept and not got[40].kept and not got[41].kept and got[42].kept


@pytest.mark.parametrize("copied", [14, 24])
def test_near_duplicates_are_found_among_documents_that_share_a_passage(spark, copied):
    # Made-up words: 300 shared ones and 50 of each document's own, so that two documents are 0.75 alike.
    passage = [f"common{k}" for k in range(300)]
    own = [[f"w{d}x{k}" for k in range(50)] for d in range(4000)]
    own += [own[d][:copied] + [f"v{d}x{k}" for k in range(50 - copied)] for d in range(200)]
    texts = spark.createDataFrame([(d, " ".join(passage + words)) for d, words in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(texts.repartition(8), width=1).collect()}
    assert got == {d: d if d < 4000 else d - 4000 for d in range(4200)}


def test_many_near_copies_are_joined_without_listing_their_pairs(spark, monkeypatch):
    # Made-up words: copies of one text, each with 5 or 10 of its 100 words changed, so that some pairs are links and others not.
    pick, n = random.Random(5), 1500
    words = [[f"w{k}" for k in range(100)] for _ in range(n)]
    for d, own in enumerate(words):
        for k in pick.sample(range(100), pick.choice((5, 10))):
            own[k] = f"v{d}x{k}"
    rows_of_pairs = []

    def counted(df, step):
        table = staged(df, step)
        if {"a", "b"} <= set(table.columns):
            rows_of_pairs.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates_module, "staged", counted)
    texts = spark.createDataFrame([(d, " ".join(own)) for d, own in enumerate(words)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(texts.repartition(8), width=1).collect()}
    kept = np.array([[w[0] == "w" for w in own] for own in words], np.float32)
    both = kept @ kept.T
    linked, expected = 180 * both >= 80 * 200, np.arange(n)
    while (least := np.where(linked, expected, n).min(axis=1)).tolist() != expected.tolist():
        expected = least
    assert got == dict(enumerate(expected.tolist())) and 1 < len(set(got.values())) < n
    assert max(rows_of_pairs) < 20 * n


def test_packing_is_an_exact_round_trip(docs):
    pieces = token_pieces(docs, 512, with_ids=True).cache()
    packed = pack(pieces, 512)
    rows = packed.collect()
    assert len(rows) == pieces.count()
    joined = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    for r in rows:
        assert joined[r.sequence_id][r.offset:r.offset + r.length] == r.ids
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) == r.ids_crc32
    assert sum(map(len, joined.values())) == sum(r.length for r in rows) and max(map(len, joined.values())) <= 512


def test_packing_plan_finds_the_optimum_that_best_fit_misses():
    # Best fit pairs 6 with 4 and needs a fourth sequence; 6+2+2, 5+5 and 4+3+3 fill three.
    plan = plan_packing({6: 1, 5: 2, 4: 1, 3: 2, 2: 2}, 10)
    assert sum(n for n, _ in plan) == 3 and sum(n * sum(kind) for n, kind in plan) == 30


def test_mixture_uses_every_document_and_limits_repeats(docs):
    mixed = mix_sources(docs, max_repeats=2.0)
    uses = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(uses) == {r.doc_id for r in docs.collect()} and max(v for k, v in uses.items() if k != 3) <= 2
    assert mixed.columns[:len(docs.columns)] == docs.columns
    assert mixed.where("mix_position < 0 OR mix_position > 1").count() == 0


def test_classifiers_tell_made_up_classes_apart(spark):
    # Insults and junk lines are made up for the test.
    rows = [(k, prose(k, 80) + (" you worthless idiot scum" * 3 if k % 4 == 0 else ""), k % 4 == 0) for k in range(240)]
    rows += [(k, " | ".join(prose(k, 50).split()), False) for k in range(240, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = docs.select("doc_id", F.col("bad").cast("int").alias("toxic"),
                         (F.col("doc_id") < 240).cast("int").alias("quality"))
    odd = docs.unionByName(spark.createDataFrame([(900, None, None), (901, "", None)], docs.schema))
    toxic = odd.withColumn("p", fit_toxicity(docs, labels).score()).collect()
    assert all(0 <= r.p <= 1 for r in toxic)
    assert sum((r.p >= 0.3) == r.bad for r in toxic if r.bad is not None) >= 380
    good = odd.withColumn("p", fit_quality(docs, labels).score()).collect()
    assert sum((r.p >= 0.3) == (r.doc_id < 240) for r in good if r.doc_id < 900) >= 390
    unlabelled = fit_quality(docs, labels.limit(0)).score()
    assert 0 <= odd.withColumn("p", unlabelled).first().p <= 1


def test_languages_and_texts_without_letters(spark):
    names = {"en": "the quick brown fox jumps over that lazy dog with them", "de": "der schnelle braune fuchs springt über"}
    rows = [(k, prose(k, 30, names[n]), n) for k in range(60) for n in names]
    docs = spark.createDataFrame([*rows, (99, None, "en"), (99, "12 !!", None), (99, "", "de")],
                                 "doc_id long, text string, lang string")
    for r in docs.withColumn("found", fit_languages(docs).predict()).collect():
        assert r.found.lang_pred == (r.lang if r.doc_id < 99 else "und") and 0 <= r.found.score <= 1


def test_language_model_counts_and_beats_word_frequency(docs):
    scores = {r.doc_id: r for r in score_documents(docs, docs.where("doc_id % 4 <> 1")).collect()}
    assert scores[42].n_tokens == scores[43].n_tokens == 1 and scores[45].n_tokens == 2 and scores[45].n_known == 1
    known = [scores[k] for k in range(40)]
    assert sum(r.score for r in known) > sum(r.base_score for r in known) and all(r.score <= 0 for r in known)


def test_language_model_learns_contexts_outside_its_starting_sample(spark, monkeypatch):
    # Made-up texts: the word before decides whether "so" ends in a full stop or a comma.
    rows = [(k, " ".join(f"w{k % 20} so{'.,'[k % 2]}" for _ in range(60))) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(language_model, "STARTING_TEXTS", 1)
    scores = score_documents(docs, docs).collect()
    assert sum(r.score - r.base_score for r in scores) > 0.3 * sum(r.n_tokens for r in scores)


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == pack_documents(none).count() == mix_sources(none).count() == 0
    assert score_documents(none, none).count() == 0
    assert none.withColumn("found", fit_languages(none).predict()).count() == 0


def test_page_text_without_template(spark):
    page = ("<html><head><title>T</title></head><body><div class=x1><a>Home {0}</a></div><article><h1>Head</h1>"
            "<p>One &amp; <b>two<br>three<p>Number {0}</article><footer>f</footer>")
    rows = [(k, f"https://a.example/{k}", page.format(k), "old") for k in range(5)]
    rows += [(8, None, None, None), (9, "https://b.example/", "<p>Lone  text<!-- no --><script>1</script>", None)]
    got = {r.page_id: r.text for r in
           extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[2] == "Head\nOne & two three\nNumber 2" and got[8] == "" and got[9] == "Lone text"
    assert Page("<p>a<p").text(set()) == "a"


def test_page_text_keeps_articles_in_named_wrappers():
    page = ("<form id=aspnet><div class='content with-comments'><article class='post sidebar'><h2 id='related-work'>Related"
            "</h2><p>The long text of the article</article></div><div class='comments'><article>Nice</article></div></form>")
    assert Page(page).text(set()) == "Related\nThe long text of the article"
    assert Page("<div class='content with-comments'><p>Text</div><div class='big ad'>Buy</div>").text(set()) == "Text"


@pytest.mark.parametrize(("page", "text"), [
    ("<p>Before <svg class=i/> after</p><p>More <math/>text</p>", "Before after\nMore text"),
    ("<p>Before <svg><path d='m0'/><text>no</text></svg>after</p><p>More</p>", "Before after\nMore"),
    ("<div class='cookie-notice'>We use cookies</div><p>Text</p><div class='site-footer'>Imprint</div>", "Text"),
    ("<div class='has-sidebar'><p id=related-work>Text</p></div>", "Text"),
])
def test_page_text_of_a_lone_page(page, text):
    assert Page(page).text(set()) == text


def test_page_text_keeps_copies_and_recurring_words_without_article(spark):
    page = "<body><div><p>Home and contact</div><div><h2>Summary</h2><p>Text {0} is <b>very</b> long, {0} words</div>"
    rows = [(k, f"https://a.example/{k}", page.format(k)) for k in range(8)]
    rows += [(k, f"https://a.example/{k}", "<div><p>One page</p><p>under many addresses</p></div>") for k in range(8, 16)]
    got = {r.page_id: r.text for r in
           extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Summary\nText 3 is very long, 3 words" and got[9] == "One page\nunder many addresses"


def test_ordinary_dictionary_holds_every_script():
    # Made-up slices: the Cyrillic ones come last in alphabetical order.
    ordinary = [prose(k, 200)[:1000].encode() for k in range(100)] + [("река " * 100).encode()] * 40
    assert "река".encode() in WindowDistance([b"you idiot"], ordinary).dictionaries[0]
