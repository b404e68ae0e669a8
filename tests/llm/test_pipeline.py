"""Stages of the corpus pipeline on rows that each of them must carry through."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_packing_stage_keeps_the_token_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {2**60 + 1: "rain fell on all the roofs", None: "the cat sat on the mat"}
    found = corpus_pipeline.pack_documents(spark, documents(spark, rows.items()), "").collect()
    ids = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in found}
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in rows.items()}


def test_one_document_of_every_group_stays_whatever_its_id(spark):
    rows = [(None, "only here a b c"), (None, "twice without an id"), (None, "twice without an id"), (3, "same row"),
            (3, "same row"), (3, "other text of that id"), (None, "named once"), (9, "named once"), (8, "named once")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [
        ("named once", 8), ("only here a b c", None), ("other text of that id", 3), ("same row", 3), ("twice without an id", None)]


WORDS = {
    "en": "the cat sat on a warm mat while rain fell over every roof and children walked home from school with bread".split(),
    "de": "die Katze schlief auf dem Dach als der Regen kam und viele Kinder liefen schnell nach Hause mit frischem Brot".split(),
}
FINNISH = "kissa nukkui katolla kun sade alkoi ja monet lapset juoksivat nopeasti kotiin tuoreen leivän kanssa".split()


def prose(words, seed, n=300):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose in two languages, with columns named like results of the stages."""
    rows = [(i, prose(WORDS[lang], i), lang, "web", 0, f"own {i}", i, i) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, prose(WORDS["en"], 50), None, None, 0, None, None, None), (51, prose(FINNISH, 51), None, "web", 0, "own", 1, 1),
             (52, None, "en", "web", None, "own", 1, 1), (53, "", "en", "web", 0, "own", 1, 1), (54, "12 34 ...", "en", "web", 0, "own", 1, 1),
             (55, " ".join(WORDS["de"][:10] * 30), "de", "web", 0, "own", 1, 1), (0, rows[0][1], "en", "web", 0, "own 0", 0, 0)]
    return spark.createDataFrame(rows, SCHEMA + ", score string, kept long, row long")


def test_languages_without_labels_and_texts_without_letters_go(spark, corpus):
    found = corpus_pipeline.identify_language(spark, corpus, "")
    assert found.columns == corpus.columns
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == [0, *range(40), 50, 55]
    assert all(r.score == f"own {r.doc_id}" and r.kept == r.doc_id for r in rows[:41])
    assert rows[41].lang == "en"


def test_repetitive_texts_go(spark, corpus):
    found = corpus_pipeline.apply_quality_rules(spark, corpus.filter("doc_id not in (50, 51)"), "")
    assert found.columns == corpus.columns
    assert sorted((r.doc_id, r.score) for r in found.collect()) == sorted([(0, "own 0"), *((i, f"own {i}") for i in range(40))])


def test_secrets_are_cut_and_lengths_follow(spark):
    # The password is made up for the test.
    rows = {1: "log in with password: Xy12345678 please", 2: "nothing here", 3: None}
    found = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, documents(spark, rows.items()), "").collect()}
    assert "Xy12345678" not in found[1].text and found[1].text.endswith(" please") and found[1].n_chars == len(found[1].text)
    assert (found[2].text, found[3].text) == ("nothing here", None)


def test_all_stages_in_order(spark, corpus, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == {*range(40), 50}
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert whole.filter("n <> all").count() == 0


def test_no_documents(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
