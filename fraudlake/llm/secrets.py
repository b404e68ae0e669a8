"""Secret scanning of versioned texts through a ledger of scanned blobs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.session import staged


@dataclass(frozen=True)
class Rule:
    """One kind of secret: a pattern, and the version under which findings are filed.

    ``group`` of a match must have ``least`` characters, else the match is
    dropped. A text without any of the lower-case ``hints`` is not searched.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False
    hints: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


#: What may part the lines of a key: white space, also escaped, and the marks of quotes, comments and diffs.
_BREAK = r"""(?:\\[rnt]|[\s"'>#*,-])"""
#: A private key from its BEGIN line to its END line. Without one it ends with its base64 lines, the last
#: of which may be short if it stands alone; header lines may come before them.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_BREAK}++[A-Za-z-]+:(?:(?!\\[rn])[^\r\n])*+)*+"
    rf"(?:{_BREAK}++(?:[A-Za-z0-9+/]|\\/){{16,}}+={{0,2}})++"
    rf"(?:(?:\r?\n|\\n)[A-Za-z0-9+/]+={{0,2}}(?=[\r\n\\\"']|\Z))?)?"
)

BASE_RULES = (
    Rule(
        "assign",
        1,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
        ignore_case=True,
        hints=("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=16, hints=("akia",)),
    Rule("hex", 1, r"[0-9a-f]{32,}+"),
)

MORE_RULES = (
    Rule("private_key", 2, PRIVATE_KEY, hints=("private key-----",)),
    Rule("web_token", 1, r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", hints=("eyj",)),
    Rule("repo_token", 1, r"\bgh[opsur]_[A-Za-z0-9]{36,}", hints=("gho_", "ghp_", "ghs_", "ghu_", "ghr_")),
    Rule("url_login", 1, r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/@]{4,}@[\w.-]+", hints=("://",)),
)

RULES = BASE_RULES + MORE_RULES

FINDINGS = "array<struct<start:long,end:long,rank:int,kind:string>>"


def spans(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Non-overlapping matches from the left, in code points, end exclusive."""
    found = re.finditer(rule.pattern, text, re.ASCII | re.IGNORECASE * rule.ignore_case)
    return [m.span() for m in found if len(m[rule.group]) >= rule.least]


def scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One ledger row per blob and rule key in ``todo``, with or without findings."""
    ranks = {rule.key: (rank, rule) for rank, rule in enumerate(rules)}

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for blob, text, todo in zip(batch["blob"], batch["text"], batch["todo"]):
                lowered = text.lower()
                for key in todo:
                    rank, rule = ranks[key]
                    searched = not rule.hints or any(hint in lowered for hint in rule.hints)
                    found = spans(text, rule) if searched else []
                    rows.append((blob, key, [(start, end, rank, rule.kind) for start, end in found]))
            yield pd.DataFrame(rows, columns=["blob", "rule", "findings"])

    return blobs.select("blob", "text", "todo").mapInPandas(scanned, f"blob string, rule string, findings {FINDINGS}")


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_ledger(
    versions: DataFrame, text_col: str = "text", ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Scan what the ledger does not cover yet; returns the new ledger rows, stored.

    ``versions`` holds every version of every path, any number of times each.
    A text is scanned once however many paths and versions carry it, and only
    under the rule versions that have not seen it: after a rule changes, raise
    its version and only that rule runs again. Append the result to the ledger.
    """
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(blob_id(F.col(text_col)).alias("blob"), text.alias("text"))
    if ledger is None:
        unseen = blobs.dropDuplicates(["blob"]).withColumn("todo", keys)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        left = F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        known = blobs.select("blob").distinct().join(seen, "blob", "left").select("blob", left.alias("todo"))
        open_blobs = known.filter(F.size("todo") > 0)
        unseen = blobs.dropDuplicates(["blob"]).join(open_blobs, "blob")
    return staged(scan(unseen, rules), "secret-ledger")


def findings_by_blob(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, findings`` of the blobs with findings under the current rule versions.

    Findings are sorted by start, then by the order of the rules.
    """
    current = ledger.filter(F.col("rule").isin([rule.key for rule in rules]) & (F.size("findings") > 0))
    own = current.dropDuplicates(["blob", "rule"]).groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("f"))
    by_place = F.array_sort(
        F.transform("f", lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))
    )
    return own.select("blob", by_place.alias("findings"))


def find_secrets(
    versions: DataFrame, text_col: str = "text", ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Join the findings of every blob back to all rows that carry it.

    Returns the columns of ``versions`` without the text, plus ``findings``, an
    array of ``start, rank, end, kind`` (``rank`` is the rule's place in
    ``rules``), empty where a text is clean, null or empty. Repeated rows stay;
    a column of that name is replaced.
    """
    fresh = update_ledger(versions, text_col, ledger, rules)
    every = fresh if ledger is None else fresh.unionByName(ledger.select(fresh.columns))
    kept = [F.col(f"`{c}`") for c in versions.columns if c not in (text_col, "findings")]
    paths = versions.select(F.struct(*kept).alias("path"), blob_id(F.col(text_col)).alias("blob"))
    found = findings_by_blob(every, rules)
    none = F.array().cast(found.schema["findings"].dataType)
    return paths.join(found, "blob", "left").select("path.*", F.coalesce("findings", none).alias("findings"))


def redact(versions: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with every secret replaced by ``mark``, overlapping ones by a single one.

    Texts without secrets, null ones included, stay as they are.
    """
    found = findings_by_blob(update_ledger(versions, text_col))
    marked = versions.select(F.struct("*").alias("row"), blob_id(F.col(text_col)).alias("blob"))
    start_of = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    text = F.col(f"row.`{text_col}`")

    def cut(state: Column, span: Column) -> Column:
        ahead = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        clear = span["start"] >= state["at"]
        return F.struct(
            F.when(clear, F.concat(state["out"], ahead, F.lit(mark))).otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    rest = lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    cleaned = F.when(F.col("findings").isNull(), text).otherwise(F.aggregate("findings", start_of, cut, rest))
    columns = [cleaned.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in versions.columns]
    return marked.join(found, "blob", "left").select(*columns)
