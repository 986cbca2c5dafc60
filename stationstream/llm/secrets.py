"""Secrets in every version of every text, each distinct text scanned once.

Texts are addressed by their SHA-256, like the blobs of a version control
system.  A ledger records which blobs were scanned under which version of
the rules.  A scan reads only the blobs that the ledger lacks, adds what it
finds, and joins the findings back to every path and version that holds the
blob.  All of it is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.session import path_exists, run_folder

#: What may stand between the lines of a key, also where the key is quoted in source code.
_BREAK = r"""(?:[\s"'>,+]|\\[nr])*+"""
#: A private key up to its END line, or without one as far as its headers and base64 lines go.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|"
    rf"(?:{_BREAK}(?:Proc-Type|DEK-Info):\x20*+[^\s\\]++)*+(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)*+"
    rf"""(?:{_BREAK}[A-Za-z0-9+/]++(?:={{1,2}}+|(?=["',]*+(?:[\r\n]|\\[nr]|\z))))?+)""")
#: Kind: pattern, group whose length counts, its least length.  A match that is too short still takes up its text.
RULES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "private_key": (PRIVATE_KEY, 0, 1),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    "service_token": (r"(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})", 0, 1),
    "url_password": (r"[a-z][a-z0-9+.-]{1,10}://[^\s/:@]++:[^\s/:@]++@", 0, 1),
}
#: What a text must hold for any rule to match; texts without it are done after one pass.
ANY_RULE = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|-----BEGIN |eyJ[A-Za-z0-9_-]{8}|"""
            r"gh[opsur]_[A-Za-z0-9]{36}|xox[abprs]-|AIza[A-Za-z0-9_-]{35}|://[^\s/:@]++:[^\s/:@]++@")
#: Name of these rules in the ledger; a change to any of them needs a new one.
RULES_VERSION = "3"
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start: int, kind: int, end: int>>"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def rule_spans(text: Column, kind: str) -> Column:
    """Spans of one rule, leftmost first, without overlaps; in code points, end exclusive.

    What lies between the matches is split off, and the lengths of both add
    up to the positions.
    """
    pattern, group, least = RULES[kind]
    number = list(RULES).index(kind)
    if kind == "hex":  # runs that are long enough, found without listing all shorter ones
        pattern = rf"[0-9a-f]{{{least},}}"

    def place(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
        parts = F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.char_length).alias("size"), F.transform(counted, F.char_length).alias("counted"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

        def step(state: Column, part: Column) -> Column:
            begin = state["at"] + part["gap"]
            end = begin + F.coalesce(part["size"], F.lit(0))
            span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(part["counted"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

        return F.aggregate(parts, start, step, lambda state: state["spans"])

    none = F.array().cast(SPANS)
    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, place(m)).otherwise(none))


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """``blob`` and its ``spans`` of all kinds by start, for each row of (blob, text)."""
    found = reduce(F.concat, [rule_spans(F.col("text"), kind) for kind in RULES])
    none = F.array().cast(SPANS)
    return blobs.select("blob", F.when(F.col("text").rlike(ANY_RULE), F.array_sort(found)).otherwise(none).alias("spans"))


def update_ledger(versions: DataFrame, ledger: str, rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan the blobs of (path, blob, text) that ``ledger`` lacks under these rules, and return all its rows for them."""
    spark = versions.sparkSession
    holders = versions.groupBy("blob").agg(F.min("path").alias("path"))
    if path_exists(spark, ledger):
        scanned = spark.read.parquet(ledger).where(F.col("rules") == rules_version)
        holders = holders.join(scanned, "blob", "left_anti")
    # One path stands for each blob; only its text is scanned.
    unseen = versions.join(holders.hint("shuffle_hash"), ["path", "blob"], "left_semi")
    scan_blobs(unseen).withColumn("rules", F.lit(rules_version)).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger).where(F.col("rules") == rules_version)


def with_findings(documents: DataFrame, ledger: str, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``documents`` with the spans of each row's blob, null if it has none, and the name of that column."""
    longest = max(map(len, documents.columns))  # longer names clash with none
    blob_col, spans_col = "blob".ljust(longest + 1, "_"), "spans".ljust(longest + 1, "_")
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.sha2(text.cast("binary"), 256)
    versions = documents.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("path"), blob.alias("blob"), text.alias("text"))
    findings = update_ledger(versions, ledger).where(F.size("spans") > 0).dropDuplicates(["blob"]).select(F.col("blob").alias(blob_col), F.col("spans").alias(spans_col))
    return documents.withColumn(blob_col, blob).join(findings, blob_col, "left").drop(blob_col), spans_col


def find_secrets(documents: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` (start, kind number, end) of the secrets in every row's text.

    ``ledger`` is a folder of Parquet files that grows from scan to scan; it
    may not exist yet.  A null text is empty and has no spans.  Rows with the
    same id or text each get their row.
    """
    found, spans = with_findings(documents.select(id_col, text_col), ledger, id_col, text_col)
    return found.select(id_col, F.coalesce(spans, F.array().cast(SPANS)).alias("spans"))


def redact_secrets(documents: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with the secrets in ``text_col`` replaced by a mark."""
    found, spans = with_findings(documents, ledger, id_col, text_col)
    text = F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(redact(F.col(text_col), F.col(spans)))
    return found.withColumn(text_col, text).select(documents.columns)


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, RULES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of overlapping or touching spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
        begins = (span["start"] > state["at"]) | (F.size(state["parts"]) == 0)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(begins, fresh).otherwise(state["parts"]).alias("parts"))

    whole = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the secrets of every document are, under a ledger that begins empty."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "secrets-ledger"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(i).__eq__)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
