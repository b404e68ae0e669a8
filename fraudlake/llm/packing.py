"""Packing of tokenized texts into training sequences under several limits at once."""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_AT_ONCE = 1_000_000
TEXTS_TOGETHER, WORDS_TOGETHER = 200, 1000
WORD_END, STOPS = "</w>", b".,;:!?*$%&#|"
#: Text behind one packing pool: about a thousand examples, of which one sequence stays unfilled.
POOL_BYTES = 4_000_000


def normalized(word: bytes) -> str:
    """A word as the tokenizer splits it: some letters become a letter and a mark."""
    return normalize("NFC", word.decode()).lower()


class WordEncoder:
    """Token ids of whole texts, each different word tokenized once.

    For tokenizers that ignore case, drop white space, split words from stops
    and mark the last token of each, so that a text's ids are those of its words
    in turn.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.encode("utf-8", "replace").lower().split() for text in texts]
        words = set().union(*split)
        fresh = words.difference(self.known)
        if len(self.known) + 2 * len(fresh) > KNOWN_AT_ONCE:
            self.known.clear()
            fresh = words
        # Stops behind a word are tokens of their own, so words that differ in them share a stem.
        stopped = {word: stem for word in fresh if len(stem := word.rstrip(STOPS)) < len(word)}
        stopped = {w: s for w, s in stopped.items() if s[-1:].isalnum() or normalized(s)[-1:].isalnum()}
        parts = fresh.difference(stopped).union(stopped.values(), (w[len(s) :] for w, s in stopped.items()))
        self._learn(list(parts.difference(self.known)))
        for word, stem in stopped.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]
        # The words of these texts alone stay in the core's cache while the texts are put together.
        here = {word: self.known[word] for word in words}
        return [b"".join(map(here.__getitem__, text)) for text in split]

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize words side by side; a word of letters ends at the first id that ends a word."""
        texts = {word: word.decode() for word in words}
        plain = [word for word in words if word.isalpha() or normalized(word).isalpha()]
        for at in range(0, len(plain), WORDS_TOGETHER):
            some = plain[at : at + WORDS_TOGETHER]
            joined = " ".join(map(texts.__getitem__, some))
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
            data = ids.tobytes()
            self.known.update((word, data[a:b]) for word, a, b in zip(some, cuts, cuts[1:], strict=False))
        others = [word for word in words if word not in self.known]
        found = self.tokenizer.encode_batch_fast([texts[word] for word in others], add_special_tokens=False)
        self.known.update((word, np.array(e.ids, dtype="<u4").tobytes()) for word, e in zip(others, found))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, which keeps the words it knows from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def token_ids(texts: pd.Series, tokenizer_json: str) -> list[bytes]:
    """Token ids of texts, four bytes an id; null texts count as empty."""
    encoder = word_encoder(tokenizer_json)
    blocks = (texts.iloc[at : at + TEXTS_TOGETHER] for at in range(0, len(texts), TEXTS_TOGETHER))
    return [ids for block in blocks for ids in encoder([t or "" for t in block])]


def pack(
    tokens: np.ndarray, loss: np.ndarray, max_tokens: int, max_segments: int, max_loss: int, cut: bool
) -> list[tuple[int, int, int, int]]:
    """Fill sequences one after the other; returns (example, start, length, sequence) in order.

    Each example has a number of tokens, the last ``loss`` of which bear loss.
    Of the examples that fit, the next is the one whose tokens, segment and
    loss-bearing tokens, as shares of the limits, have the largest dot product
    with the shares that are left. With ``cut``, an example that exceeds a limit
    fills whole sequences first, and where nothing fits, part of the best
    example fills the sequence up. Without it, examples stay whole, and one
    that exceeds a limit gets a sequence of its own.
    """
    example, size, borne = np.arange(len(tokens)), np.array(tokens, dtype=np.int64), np.array(loss, dtype=np.int64)
    placed: list[tuple[int, int, int, int]] = []
    full = (max_tokens, max_segments, max_loss)
    left, sequence, count = full, 0, len(tokens)
    while count:
        own, own_loss = size[:count], borne[:count]
        # Each example is one segment, so the segment limit adds the same to every product.
        score = own * (left[0] / max_tokens**2) + own_loss * (left[2] / max_loss**2)
        fits = (own <= left[0]) & (own_loss <= left[2])
        place = int(np.where(fits, score, -1.0).argmax())
        whole = bool(fits[place])
        if not whole:
            place = int(score.argmax())
        need, need_loss = int(own[place]), int(own_loss[place])
        if whole:
            take = need
        elif cut:
            # Loss-bearing tokens come last, so the tokens ahead of them don't count.
            take = min(left[0], need - need_loss + left[2])
        else:
            take = need if left == full else 0
        if take == 0:
            left, sequence = full, sequence + 1
            continue
        placed.append((int(example[place]), int(tokens[example[place]]) - need, take, sequence))
        rest = need - take
        left = (left[0] - take, left[1] - 1, left[2] - need_loss + min(need_loss, rest))
        if rest:
            size[place], borne[place] = rest, min(need_loss, rest)
        else:
            count -= 1
            for column in (example, size, borne):
                column[place] = column[count]
        if left[0] <= 0 or left[1] <= 0:
            left, sequence = full, sequence + 1
    return placed


def pack_sequences(
    examples: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    max_tokens: int = 2048,
    max_segments: int = 128,
    max_loss: int | None = None,
    end_id: int = 1,
    cut: bool = True,
) -> DataFrame:
    """Tokenize examples and place them in sequences of at most ``max_tokens`` tokens.

    An example is its prompt, if ``prompt_col`` is given, and its text, which
    alone bears loss, with ``end_id`` behind it. Returns a row per piece:
    ``id_col, start, length, ids`` (binary, four bytes an id), ``doc_tokens``
    (of the whole example), ``sequence_id`` and ``offset`` in the sequence.

    Examples are dealt by hash into pools of bounded size, each tokenized and
    packed alone by :func:`pack`, so a hot source spreads over all pools. Null texts count as
    empty; repeated rows are packed as often as they come; no rows give none.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    size = examples.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    pools = 1 + size // POOL_BYTES
    limits = (max_tokens, max_segments, max_tokens if max_loss is None else max_loss, cut)

    end = np.array([end_id], dtype="<u4").tobytes()
    prompt = F.lit(None).cast("string") if prompt_col is None else F.col(prompt_col)
    rows = examples.select(F.col(id_col).alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text")).withColumn(
        "pool", F.pmod(F.xxhash64("id", "text"), F.lit(pools))
    )

    def packed(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["id", "text", "prompt"])  # a task that runs again makes the same sequences
        texts = [ids + end for ids in token_ids(pool["text"], tokenizer)]
        prompts = [b""] * len(texts) if prompt_col is None else token_ids(pool["prompt"], tokenizer)
        ids = [np.frombuffer(p + t, dtype="<u4") for p, t in zip(prompts, texts)]
        tokens = np.array([len(x) for x in ids])
        loss = np.array([len(t) // 4 for t in texts])
        pieces = pd.DataFrame(pack(tokens, loss, *limits), columns=["example", "start", "length", "sequence_id"])
        names = pool["id"].to_numpy()
        return pd.DataFrame(
            {
                "id": names[pieces["example"]],
                "start": pieces["start"],
                "length": pieces["length"],
                "ids": [ids[e][s : s + n].tobytes() for e, s, n in pieces[["example", "start", "length"]].to_numpy()],
                "doc_tokens": tokens[pieces["example"]],
                "sequence_id": pieces["sequence_id"] + (int(pool["pool"].iloc[0]) << 32),
                "offset": pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"],
            }
        )

    kind = examples.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.groupBy("pool").applyInPandas(packed, schema).withColumnRenamed("id", id_col)
