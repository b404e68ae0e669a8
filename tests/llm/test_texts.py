"""Scores, rules and codings of texts against plain versions, round trips and odd rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlake.llm import attention_quality, byte_bpe, context_tree, divergence, jobs, language, packing, preference, secrets

ENGLISH = "the cat sat on the mat and it was warm in the house of my friend while rain fell on all the roofs".split()
GERMAN = "die Katze lag auf dem Dach und es war warm in dem Haus meines Freundes als der Regen auf alle fiel".split()


def prose(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(ENGLISH if i % 2 else GERMAN, 80, i), "en" if i % 2 else "de") for i in range(60)]
    rows += [(90, None, "en"), (91, "", None), (92, "12 34 ...", "de"), (93, rows[0][1], "de"), (93, rows[0][1], "de")]
    return spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, lang string, score double")


def test_language_of_unseen_texts(spark, docs):
    found = {r.doc_id: r for r in language.predict_language(docs, language.fit(docs.filter("doc_id < 40"))).collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") and found[i].score > 0.9 for i in range(40, 60))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (90, 91, 92))
    untrained = language.predict_language(docs, language.fit(docs.limit(0)))
    assert untrained.filter("lang_pred <> 'und'").count() == 0


def test_quality_rules(spark, docs):
    usual = divergence.references(docs.filter("doc_id < 60"))
    repeated = " ".join(["one two three four five six seven eight"] * 5)
    odd = spark.createDataFrame(
        [(1, prose(ENGLISH, 200, 1)), (2, repeated), (3, None), (4, " ".join(f"{w}$$$" for w in prose(ENGLISH, 200, 2).split())),
         (5, "same line\nother\nsame line\n\n \n")], "doc_id long, text string")
    found = {r.doc_id: r for r in divergence.quality_rules(odd, usual).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert (found[2].n_repeat_words, found[2].base_failed, found[4].base_failed) == (40, True, False)
    assert (found[5].n_dup_lines, found[5].n_words, found[5].word_chars, found[4].n_symbols) == (1, 5, 21, 600)
    assert divergence.quality_rules(odd, []).filter("kept").count() == 2
    assert divergence.quality_rules(odd.limit(0), usual).count() == 0


def test_quality_learned_from_document_labels(spark, docs):
    good = docs.filter("doc_id < 60").select("doc_id", "text", F.lit(1).alias("quality"))
    bad = good.select(F.col("doc_id") + 100, F.concat("text", F.lit(" BUY!! NOW!!" * 30)), F.lit(0))
    both = good.union(bad)
    weights = attention_quality.fit(both.filter("doc_id % 5 > 0"))
    right = attention_quality.score_quality(both.filter("doc_id % 5 = 0"), weights).filter("(score >= 0.5) = (quality = 1)")
    assert right.count() >= 22
    assert attention_quality.score_quality(docs, weights).filter("score between 0 and 1").count() == docs.count()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    x, starts, labels = rng.random((7, attention_quality.FEATURES)), np.array([0, 3]), np.array([0.0, 1.0])
    shapes = {"encode": (x.shape[1], 4), "encode0": (4,), "view": (4, 3), "gate": (4, 3), "attend": (3,), "score": (4,), "score0": (1,)}
    w = {name: rng.normal(size=shape) * 0.3 for name, shape in shapes.items()}

    def loss():
        p = attention_quality.forward(w, x, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in attention_quality.gradients(w, x, starts, labels).items():
        w[name].flat[0] += 1e-5
        above = loss()
        w[name].flat[0] -= 2e-5
        assert slope.flat[0] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)
        w[name].flat[0] += 1e-5


def test_context_tree_chances_sum_to_one_and_base_score(spark, docs):
    model = context_tree.fit(docs.select("text"), depth=3)
    runs = np.array([int.from_bytes(b"at ", "big") << 8 | byte for byte in range(256)])
    assert np.exp2(model.tree.log2(runs).astype(float)).sum() == pytest.approx(1, abs=1e-4)
    texts = [(r.text or "").encode().lower().split() + [b""] for r in docs.collect()]
    counts = {w: sum(t.count(w) for t in texts) for t in texts for w in t}
    total, types = sum(counts.values()), len(counts)
    new = spark.createDataFrame([(1, "The unseen cat"), (2, None)], "doc_id long, text string")
    for frequent in (1, 2_000_000):
        found = {r.doc_id: r for r in context_tree.score(new, model, frequent=frequent).collect()}
        for i, words in ((1, [b"the", b"unseen", b"cat", b""]), (2, [b""])):
            expected = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (types + 1))) for w in words)
            assert found[i].base_score == pytest.approx(expected)
            assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in counts for w in words))
            assert found[i].score < 0


def test_context_tree_keeps_rare_contexts(spark):
    texts = [prose(ENGLISH, 10_000, i) for i in range(12)] + ["qzxvkj"] * 3
    model = context_tree.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    chance = 2 ** model.tree.log2(np.array([int.from_bytes(b"qzxvkj", "big")]))[0]
    assert chance > 0.3
    new = spark.createDataFrame([(1, "qzxvkj"), (2, "the cat qzx unseen \u00e9"), (3, None)], "doc_id long, text string")
    runs, starts = context_tree.byte_runs([(r.text or "").encode() for r in new.collect()], 5)
    expected = np.add.reduceat(model.tree.log2(runs), starts) * math.log10(2)
    for frequent in (1, 100, 2_000_000):
        found = {r.doc_id: r.score for r in context_tree.score(new, model, frequent_runs=frequent).collect()}
        assert [found[i] for i in (1, 2, 3)] == pytest.approx(expected, rel=1e-5)


def test_byte_bpe_round_trip(spark):
    import tiktoken

    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    other = tiktoken.Encoding("own", pat_str=jobs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["Hello, world  !\n\n x", "Ünïcode 漢字 😀👍🏽", "", None, "a" * 5000, "<|endoftext|> it's 12345\t\x00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    coded = rows.select("n", "text", byte_bpe.encode(F.col("text"), tokens, jobs.SPLIT_PATTERN).alias("ids"))
    for r in coded.withColumn("back", byte_bpe.decode(F.col("ids"), tokens)).collect():
        assert r.ids == other.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")


def test_packing_places_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    long = docs.select("doc_id", "text").filter("doc_id < 93").union(spark.createDataFrame([(500, prose(ENGLISH, 3000, 9) + " ... '., x'.")]))
    found = packing.pack_sequences(long, path, max_tokens=256, max_segments=4).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for r in long.collect():
        own = found[found["doc_id"] == r.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
    by = found.groupby("sequence_id")
    assert by["length"].sum().max() <= 256 and by.size().max() <= 4
    assert packing.pack_sequences(long.limit(0), path).count() == 0


def test_words_whose_letters_decompose_are_tokenized_like_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    texts = ["B\u0130LG\u0130. next, words", "\u0958 \u0958\u0958! after it", "caf\u00e9... 12.5% \u00bd;", ""]
    expected = [e.ids for e in Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in packing.WordEncoder(source)(texts)] == expected


def test_pack_keeps_all_limits():
    rng = np.random.default_rng(2)
    tokens = rng.integers(1, 900, 300)
    loss = np.minimum(tokens, rng.integers(0, 500, 300))
    for cut in (False, True):
        used = {}
        for example, start, length, sequence in packing.pack(tokens, loss, 1000, 5, 600, cut):
            borne = max(0, start + length - max(start, tokens[example] - loss[example]))
            used[sequence] = np.add(used.get(sequence, (0, 0, 0)), (length, 1, borne))
        assert (np.array(list(used.values())) <= (1000, 5, 600)).all()
        assert sum(u[0] for u in used.values()) == tokens.sum()


def test_secrets_and_ledger(spark):
    # Credentials made up for the test.
    key = "0123456789abcdef0123456789abcdef"
    rows = [(1, f'é PassWord = "{key}" AKIAABCDEFGHIJKL'), (2, "token: short AKIA123"), (3, None), (4, f"{key}0"), (5, f"{key}0")]
    docs = spark.createDataFrame(rows, "path long, text string")
    found = {r.path: [(f.kind, f.start, f.end) for f in r.findings] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [("assign", 2, 46), ("hex", 14, 46), ("access", 48, 64)], 2: [], 3: [], 4: [("hex", 0, 33)], 5: [("hex", 0, 33)]}
    ledger = secrets.update_ledger(docs.filter("path < 5"))
    assert secrets.update_ledger(docs, ledger=ledger).count() == 0
    changed = (*secrets.RULES[1:], secrets.Rule("assign", 2, "short"))
    assert secrets.update_ledger(docs, ledger=ledger, rules=changed).select("rule").distinct().collect() == [("assign/2",)]
    assert {r.path: r.text for r in secrets.redact(docs).collect()} == {
        1: 'é [secret]" [secret]', 2: rows[1][1], 3: None, 4: "[secret]", 5: "[secret]"}


def test_private_keys_are_found_whole(spark):
    # Keys made up for the test.
    line, begin, end = "MIIEabcd0123+/xy" * 4, "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    keys = [
        f"{begin}\n{line}\n{line}\nab12=\n{end}",
        f"{begin}\n{headers}{line}\nab12=\n{end}",
        f"{begin}\\n{line}\\nab12=\\n{end}",
        f"{begin}\n-{line}\n-ab12=\n-{end}",
        f"{begin}\n{line}\n{line}\nab12=",
        f"{begin}\n{headers}{line}\n{line}",
        f"{begin}\\n{line}\\nab12",
        begin,
    ]
    docs = spark.createDataFrame([(i, f"key: {k}\nand then more text") for i, k in enumerate(keys)], "path long, text string")
    assert [r.text for r in secrets.redact(docs).orderBy("path").collect()] == ["key: [secret]\nand then more text"] * len(keys)
    two = f"{keys[4]}\n{keys[0]}"
    rule = next(r for r in secrets.RULES if r.kind == "private_key")
    assert secrets.spans(two, rule) == [(0, len(keys[4])), (len(keys[4]) + 1, len(two))]


def test_preference_pairs_part_after_the_shared_turns(spark):
    # Chat turns made up for the test.
    shared = [(1, side, 0, "user", "Hi") for side in ("chosen", "rejected")]
    rows = [*shared, shared[0], (1, "chosen", 1, "assistant", "Hello!"), (1, "rejected", 1, "assistant", "No."),
            (1, "rejected", 2, "user", None), (2, "chosen", 0, "user", "Same"), (2, "rejected", 0, "user", "Same"), (None, "chosen", 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    found = {r.pair_id: r for r in preference.format_preferences(turns).collect()}
    assert set(found) == {1, 2} and (found[2].chosen, found[2].rejected, found[2].prompt_turns) == ("", "", 1)
    one = found[1]
    assert one.prompt == "<|user|>\nHi<|end|>\n" and one.chosen == "<|assistant|>\nHello!<|end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_loss] == ["Hello!<|end|>\n"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_loss] == ["No.<|end|>\n"]


def test_every_turn_is_rendered(spark):
    # Chat turns made up for the test.
    both = [(7, side, turn, "user", text) for side in ("chosen", "rejected") for turn, text in ((0, "b"), (0, "a"), (None, "last"))]
    rows = [*both, (7, "chosen", 1, "assistant", "yes"), (7, "chosen", 1, "assistant", "also"), (7, "rejected", 1, "assistant", "no")]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    (found,) = preference.format_preferences(turns).collect()
    plain = lambda text: [part.split("|>\n")[-1] for part in text.split("<|end|>\n")[:-1]]
    assert (plain(found.prompt), found.prompt_turns) == (["a", "b"], 2)
    assert (plain(found.chosen), plain(found.rejected)) == (["also", "yes", "last"], ["no", "last"])


def test_byte_bpe_round_trip_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN_CHARS", 5)
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = spark.createDataFrame([("a few words, a few",), (None,), ("\u00fc",)], "text string")
    both = texts.select("text", byte_bpe.round_trip(F.col("text"), tokens, jobs.SPLIT_PATTERN).alias("r"), byte_bpe.encode(F.col("text"), tokens, jobs.SPLIT_PATTERN).alias("ids"))
    assert all(r.r.ids == r.ids and bytes(r.r.decoded).decode() == (r.text or "") for r in both.collect())
    assert texts.limit(0).select(byte_bpe.round_trip(F.col("text"), tokens, jobs.SPLIT_PATTERN)).collect() == []
