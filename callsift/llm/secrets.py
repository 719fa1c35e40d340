"""Secrets in texts, found once for each distinct content and rule version.

Every text is addressed by its SHA-256.  A ledger remembers which contents
were scanned under which version of the rules and what was found, so a scan
reads only contents that the ledger lacks; findings are then joined back to
every document and version that holds the content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

#: Changes with every change of RULES, so that known contents are scanned again.
RULES_VERSION = 1
#: Kind, pattern, and what a match must look like as a whole; matches never overlap within a kind.
RULES = (
    ("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     r"""(?s)^[a-zA-Z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    ("access", r"AKIA[A-Z0-9]{16,}", None),
    ("hex", r"[0-9a-f]{24,}", None),
)
#: Elements of an array that are worked on together.
BLOCK = 256
FINDINGS = "array<struct<start:int,kind:int,end:int>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements; the last may be shorter."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(values, at + 1, BLOCK))


def before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of 0 and all numbers before each one in the array.

    Growing an array copies it, so results grow within blocks, and so do the
    blocks' own totals: a text with very many secrets takes no square time.
    """

    def scan(numbers: Column) -> Column:
        begin = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(numbers, begin, lambda state, number: F.struct(
            combine(state["total"], number).alias("total"), F.concat(state["before"], F.array(state["total"])).alias("before")))

    def joined(scanned: Column) -> Column:
        starts = scan(F.transform(scanned, lambda block: block["total"]))["before"]
        return F.flatten(F.zip_with(scanned, starts, lambda block, start: F.transform(block["before"], lambda number: combine(start, number))))

    return let(F.transform(blocks(values), scan), joined)


def matches(text: Column, kind: int, pattern: str, wanted: str | None) -> Column:
    """(start, kind, end) of all matches, in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Between its matches and after the last, a text splits into one part more than it has matches.
    parts = F.zip_with(F.split(text, pattern, -1), found, lambda before, match: F.struct(
        F.char_length(before).alias("gap"), F.coalesce(F.char_length(match), F.lit(0)).alias("length"),
        (match.rlike(wanted) if wanted else match.isNotNull()).alias("good")))

    def placed(parts: Column) -> Column:
        at = before_each(F.transform(parts, lambda part: part["gap"] + part["length"]), lambda a, b: a + b)
        spans = F.zip_with(parts, at, lambda part, at: F.when(part["good"], F.struct(
            (at + part["gap"]).alias("start"), F.lit(kind).alias("kind"), (at + part["gap"] + part["length"]).alias("end"))))
        return F.filter(spans, lambda span: span.isNotNull())

    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(F.array()).cast(FINDINGS)


def find_secrets(text: Column) -> Column:
    """All spans of a text, by start and then by kind."""
    return F.array_sort(F.concat(*(matches(text, i, pattern, wanted) for i, (_, pattern, wanted) in enumerate(RULES))))


def scan(docs: DataFrame, ledger: str, version: int = RULES_VERSION) -> DataFrame:
    """Scan (doc_id, text) rows through the ledger folder; returns (doc_id, blob, findings), findings null if none.

    Null texts count as empty.  Rows may repeat a doc_id, as versions of a
    document do: each gets the findings of its own content.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("blob"))
    entries = f"{ledger}/entries"
    # One document stands for all with the same content.
    unseen = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    try:
        seen = spark.read.parquet(entries).where(F.col("rules") == version)
        unseen = unseen.join(seen.select("blob"), "blob", "left_anti")
    except AnalysisException:
        pass  # A new ledger holds nothing yet.
    holders = unseen.select(F.col("doc_id").alias("holder"), F.col("blob").alias("wanted"))
    contents = (docs.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("blob"))
                .join(holders.hint("merge"), F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("wanted"))))
    (contents.select(F.col("wanted").alias("blob"), F.lit(version).alias("rules"), find_secrets(F.col("text")).alias("findings"))
     .write.mode("append").parquet(entries))
    known = spark.read.parquet(entries).where((F.col("rules") == version) & (F.size("findings") > 0))
    return versions.join(known.select("blob", "findings").dropDuplicates(["blob"]), "blob", "left").select("doc_id", "blob", "findings")


def written(spans: Column) -> Column:
    kinds = F.array(*(F.lit(kind) for kind, _, _ in RULES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = scan(read_table(spark, tables_dir, "documents"), fresh_output_dir(spark, "secret-ledger"))
    spans = F.coalesce("findings", F.array().cast(FINDINGS))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, (kind, _, _) in enumerate(RULES)),
                        F.sha2(written(spans).cast("binary"), 256).alias("base_sha256"), written(spans).alias("spans"))


def redact(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with every found span, overlapping ones together, replaced by ``mask``."""
    reached = before_each(F.transform(findings, lambda span: span["end"]), F.greatest)
    # What stays is the text from where earlier spans end to where a span that overlaps none of them starts.
    kept = F.filter(F.zip_with(findings, reached, lambda span, at: F.struct(at.alias("start"), span["start"].alias("end"))),
                    lambda part: part["end"] >= part["start"])

    def cut(block: Column) -> Column:
        """Parts of the text; a substring is sought from the start, so they are cut out of their block's own text."""
        first = F.get(block, 0)["start"]
        own = F.substring(text, first + 1, F.get(block, F.size(block) - 1)["end"] - first)
        return let(own, lambda own: F.transform(block, lambda part: F.substring(own, part["start"] - first + 1, part["end"] - part["start"])))

    rest = F.substring(text, F.array_max(F.transform(findings, lambda span: span["end"])) + 1, F.length(text))
    masked = let(kept, lambda kept: F.array_join(F.concat(F.flatten(F.transform(blocks(kept), cut)), F.array(rest)), mask))
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars``, where there is one, counted anew.

    Each row is masked by what its own text holds, also where rows repeat a
    doc_id or lack one.  Null texts stay null.
    """
    found = scan(docs, fresh_output_dir(spark, "secret-ledger")).where("findings is not null").dropDuplicates(["doc_id", "blob"])
    blob = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = docs.select(F.struct("*").alias("doc"), blob.alias("content"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("content") == F.col("blob"))
    masked = rows.join(found.hint("merge"), same, "left").select("doc", redact(F.col("doc.text"), F.col("findings")).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.char_length("masked").cast("long")}
    return masked.select(*(changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))
