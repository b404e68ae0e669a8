"""Text quality rules: repetition, and divergence from the language's usual characters and words."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Character classes, each counted in what the ones before leave over; the last takes the rest.
CLASSES = {
    "small": r"[a-z\p{Ll}]+",
    "capital": r"\p{Lu}+",
    "blank": r"\s+",
    "digit": r"\p{Nd}+",
    "stop": r"""[.,;:?'"()-]+""",
    "other": r"(?s).+",
}


@dataclass(frozen=True)
class Reference:
    """Usual shares of character classes and of common words in one language."""

    lang: str
    classes: tuple[float, ...]
    words: dict[str, float]


def _with_classes(docs: DataFrame) -> DataFrame:
    """Add the array ``classes`` of class counts of ``text``."""
    rest = [F.col("text")]
    names = []
    for i, pattern in enumerate(CLASSES.values()):
        docs = docs.withColumn(f"_rest{i}", F.regexp_replace(rest[-1], pattern, ""))
        rest.append(F.col(f"_rest{i}"))
        names.append(f"_rest{i}")
    counts = F.array(*(F.length(a) - F.length(b) for a, b in zip(rest, rest[1:])))
    return docs.withColumn("classes", counts).drop(*names)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", common: float = 0.005) -> list[Reference]:
    """Language references from all rows that have a text and a language.

    A word is common if it makes up at least the share ``common`` of a
    language's words, so a language has ``1 / common`` of them at most.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sums = [F.sum(F.col("classes")[i]).alias(name) for i, name in enumerate(CLASSES)]
    classes = {row["lang"]: row[1:] for row in _with_classes(rows).groupBy("lang").agg(*sums).collect()}
    counts = rows.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    shares = (
        counts.join(F.broadcast(totals), "lang")
        .filter(F.col("count") >= common * F.col("total"))
        .select("lang", "word", (F.col("count") / F.col("total")).alias("share"))
        .orderBy("lang", F.desc("share"), "word")
        .collect()
    )
    found = []
    for lang, own in sorted(classes.items()):
        words = {row["word"]: row["share"] for row in shares if row["lang"] == lang}
        if words:
            found.append(Reference(lang, tuple(n / sum(own) for n in own), words))
    return found


def js_distance(counts: Column, total: Column, usual: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram of counts from usual shares.

    The divergence is the entropy of the mean of both, less the mean of their entropies.
    """
    known = sum(q * math.log2(q) for q in usual if q > 0) / 2

    def term(p: Column, q: Column) -> Column:
        mean = (p + q) / 2
        return F.when(p > 0, p * F.log2(p) / 2 - mean * F.log2(mean)).when(q > 0, -mean * F.log2(mean)).otherwise(0.0)

    shares = F.transform(counts, lambda n: n / total)
    terms = F.zip_with(shares, F.array(*map(F.lit, usual)), term)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(known), lambda x, y: x + y)))


def _repeated_words(hashes: str) -> list[tuple[str, Column]]:
    """Columns that lead to ``n_repeat_words``: words in windows that the text has twice or more."""
    n = F.size(hashes)
    windows = F.when(
        n >= WINDOW,
        F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))),
    )
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, at: F.coalesce(F.get("_placed", at)["h"] == x["h"], F.lit(False))
    starts = F.array_sort(
        F.transform(F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])
    )
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    cover = lambda s, at: F.struct(
        (s["n"] + at + WINDOW - F.greatest(s["end"], at)).alias("n"), (at + WINDOW).alias("end")
    )
    return [
        ("_windows", windows),
        ("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)),
        ("n_repeat_words", F.coalesce(F.aggregate(starts, none, cover, lambda s: s["n"]), F.lit(0)).cast("long")),
    ]


def quality_rules(
    docs: DataFrame,
    usual: list[Reference],
    text_col: str = "text",
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.29,
    least_chars: int = 400,
    least_words: int = 50,
) -> DataFrame:
    """Judge every text by its repetition and by its distance from the nearest language.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (fewer than 20 words, or over 30 % of them in repeated
    windows of eight words), ``class_distance``, ``word_distance`` and ``kept``.
    A text is kept if the base rules pass and both histograms lie within their
    limits of the language reference nearest to it. Short texts have ragged
    histograms: under ``least_chars`` characters or ``least_words`` words that
    distance is not judged. Null texts count as empty and fail. Columns that
    have the name of a result are replaced.
    """
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in results]
    common = sorted({word for ref in usual for word in ref.words})
    text = F.coalesce(F.col(f"row.`{text_col}`") if text_col in docs.columns else F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct(*kept).alias("row")).withColumn("text", text)
    rows = _with_classes(rows).withColumn("_words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("_lines", lines).select(
        "row",
        "classes",
        F.length("text").alias("_chars"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_words").cast("long").alias("n_words"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    for name, column in _repeated_words("_hashes"):
        rows = rows.withColumn(name, column)
    times = {w: F.size("_hashes") - F.size(F.array_remove("_hashes", F.xxhash64(F.lit(w)))) for w in common}
    rows = rows.withColumn("_times", F.array(*times.values()) if times else F.array().cast("array<int>"))

    fits = []
    for ref in usual:
        own = [F.get("_times", F.lit(common.index(w))) for w in ref.words]
        others = F.col("n_words") - sum(own, F.lit(0))
        by_word = js_distance(F.array(*own, others), F.col("n_words"), [*ref.words.values(), 1 - sum(ref.words.values())])
        by_class = js_distance(F.col("classes"), F.col("_chars"), list(ref.classes))
        judged = lambda distance, enough: F.when(enough, distance).otherwise(0.0)
        w = judged(by_word, F.col("n_words") >= least_words)
        c = judged(by_class, F.col("_chars") >= least_chars)
        fits.append(F.struct(w.alias("w"), c.alias("c")))
    weighed = lambda f: F.struct(
        (f["w"] / max_word_distance + f["c"] / max_class_distance).alias("both"), f["w"].alias("w"), f["c"].alias("c")
    )
    nearest = F.array_min(F.transform("_fits", weighed))
    nothing = F.expr("array(named_struct('w', 0D, 'c', 0D))")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("_fits", F.array(*fits) if fits else nothing).withColumn("_fit", nearest)
    rows = rows.withColumn("base_failed", failed)
    close = (F.col("_fit.c") <= max_class_distance) & (F.col("_fit.w") <= max_word_distance)
    verdict = F.struct(
        *results[:6],
        F.col("_fit.c").alias("class_distance"),
        F.col("_fit.w").alias("word_distance"),
        (~F.col("base_failed") & close).alias("kept"),
    )
    # A generator: a filter on the verdict stays above it, and does not repeat the work below.
    return rows.select("row", F.inline(F.array(verdict))).select("row.*", *results)
