"""Secrets in texts, with a ledger of what has been scanned already.

Every text is named by the digest of its content. A text is scanned once per rule
version, however many files or historical versions hold it; the ledger keeps what
was found, also when that is nothing, and findings are joined back to every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.session import saved

SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern (leftmost matches, none overlapping); ``value`` names the group that needs ``at_least`` characters."""

    kind: str
    pattern: str
    version: int = 1
    value: int = 0
    at_least: int = 0


#: What may stand between two lines of a key: white space, quoting, and line breaks written as escapes.
_BREAK = r"""(?:[\s"'>#]|\\+[nrt])"""
#: A private key from its first through its last line. Without a last line it goes as far as lines of base64
#: follow; a short one counts only where nothing else stands on its line.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_BREAK}++(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+(?:{_BREAK}*+[A-Za-z0-9+/]{{20,}}+={{0,2}}+)*+"
    rf"(?:{_BREAK}++[A-Za-z0-9+/]++={{0,2}}+(?=\x20*+(?:[\r\n\\\"']|\z)))?+)")

#: In the order in which spans that start together are listed.
RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               value=2, at_least=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", _PRIVATE_KEY, version=2),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def find_spans(text: Column, rule: SecretRule) -> Column:
    """Start and end (exclusive), in characters, of the rule's matches."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("match"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        good = piece["match"].isNotNull()
        if rule.at_least:
            good = good & (F.length(F.regexp_extract(piece["match"], rule.pattern, rule.value)) >= rule.at_least)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(pieces, start, add, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def scan(files: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``files``, and the ledger entries that this scan adds.

    ``files`` needs text and may have any other column but blob and findings, which are
    replaced; text itself is left out of the result. ``findings`` is an array of kind,
    start and end, by start. A NULL text is empty. The ledger has a row per blob,
    kind and version, with spans; NULL or missing means that nothing was scanned yet.
    """
    others = [c for c in files.columns if c not in ("text", "blob", "findings")]
    text = F.coalesce("text", F.lit(""))
    files = files.select(*others, text.alias("text"), F.sha2(text, 256).alias("blob"))
    blobs = files.groupBy("blob").agg(F.first("text").alias("text"))
    names = [f"{r.kind}@{r.version}" for r in rules]
    if ledger is None:
        unseen = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "kind", "version")).alias("seen"))
        unseen = (blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
                  .where(F.size(F.array_except(F.array(*map(F.lit, names)), "seen")) > 0))
    entries = F.array(*(F.when(~F.array_contains("seen", name), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
        for name, r in zip(names, rules)))
    added = saved(unseen.select("blob", entries.alias("entries")))
    new = added.select("blob", F.explode("entries").alias("entry")).where("entry is not null").select("blob", "entry.*")

    known = new if ledger is None else new.unionByName(ledger.select("blob", "kind", "version", "spans"))
    wanted = F.lit(False)
    for r in rules:
        wanted = wanted | ((F.col("kind") == r.kind) & (F.col("version") == r.version))
    rank = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind"))
    found = (known.where(wanted & (F.size("spans") > 0)).select("blob", "kind", rank.alias("rank"), F.explode("spans").alias("span"))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("span.start", "rank", "span.end", "kind"))).alias("findings")))
    result = files.select(*others, "blob").join(found, "blob", "left").withColumn("findings", F.transform(
        F.coalesce("findings", F.array().cast("array<struct<start:int,rank:long,end:int,kind:string>>")),
        lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end"))))
    return result, new


def mask_secrets(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """``text`` with every found span replaced; spans that overlap are replaced once."""
    def add(state: Column, found: Column) -> Column:
        new = found["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, found["start"] - state["at"])
        return F.struct(F.greatest(state["at"], found["end"]).alias("at"),
                        F.when(new, F.concat(state["text"], before, F.lit(mask))).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(findings) > 0, F.aggregate(findings, start, add, lambda s: F.concat(
        s["text"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in text replaced by a mask; other columns are kept."""
    # As one column, a row's own columns can't clash with those of the scan.
    found, _ = scan(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text"))
    return found.select(*(mask_secrets(F.col("row.text"), F.col("findings")).alias(c) if c == "text" else F.col("row")[c].alias(c)
                          for c in docs.columns))
