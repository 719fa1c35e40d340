"""Learning the per-context profile: counts and moments, merges and storage.

Counts are (context, kind, path, gram, n) with kinds ``context``, ``path``,
``agg_path``, ``gram1`` and ``gram3``.  Moments are (context, kind, path,
n, mean, sd, total) with kinds ``number``, ``string_length``,
``whole_length``, ``rarity1`` and ``rarity3``.  Every aggregate is a
partial + final hash aggregation, so a hot context is combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import grams
from callsift.operators.payload import once_per_call
from callsift.operators.prepare import CALL_ID, CONTEXT
from callsift.session import store

COUNT_COLUMNS = CONTEXT + ["kind", "path", "gram", "n"]
MOMENT_COLUMNS = CONTEXT + ["kind", "path", "n", "mean", "sd", "total"]


def context_counts(calls: DataFrame) -> DataFrame:
    """Profiled calls per context (the N of the other statistics)."""
    return calls.groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("n"))


def path_counts(leaves: DataFrame) -> DataFrame:
    """Calls per context and leaf path (a path occurs at most once in a call)."""
    return leaves.groupBy(*CONTEXT, "path").agg(F.count(F.lit(1)).alias("n"))


def agg_path_counts(leaves: DataFrame) -> DataFrame:
    """Calls per context and aggregated path; array siblings count once."""
    rows = once_per_call(leaves, CALL_ID + CONTEXT + ["agg_path"])
    return rows.groupBy(*CONTEXT, "agg_path").agg(F.count(F.lit(1)).alias("n"))


def gram_counts(texts: DataFrame) -> DataFrame:
    """Calls per context, aggregated path, gram size and gram, from the texts of each call."""
    return grams.counted(texts)


def _moments(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return df.groupBy(*CONTEXT, *keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"))


def number_stats(leaves: DataFrame) -> DataFrame:
    """Count, mean and population deviation of the distinct numbers of a call per aggregated path."""
    obs = once_per_call(leaves.filter(F.col("kind") == "number"), CALL_ID + CONTEXT + ["agg_path", "num"])
    return _moments(obs, ["agg_path"], "num")


def string_length_stats(leaves: DataFrame) -> DataFrame:
    """The same for distinct code-point lengths of strings."""
    strings = leaves.filter(F.col("kind") == "string").withColumn("len", F.length("str").cast("double"))
    obs = once_per_call(strings, CALL_ID + CONTEXT + ["agg_path", "len"])
    return _moments(obs, ["agg_path"], "len")


def whole_length_stats(slots: DataFrame) -> DataFrame:
    """The same for the compact JSON length of each slot."""
    return _moments(slots.withColumn("len", F.col("whole_len").cast("double")), ["slot"], "len")


def rarity_stats(rarest: DataFrame) -> DataFrame:
    """Distribution of each call's rarest-gram frequency per slot and size, with its sum."""
    return rarest.groupBy(*CONTEXT, "slot", "size").agg(
        F.count("f").alias("n"), F.avg("f").alias("mean"), F.stddev_pop("f").alias("sd"),
        F.sum("f").alias("total"))


def _null(t: str):
    return F.lit(None).cast(t)


def learn_counts(calls: DataFrame, leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """All count kinds in one long table."""
    parts = [
        context_counts(calls).select(*CONTEXT, F.lit("context").alias("kind"), _null("string").alias("path"),
                                     _null("string").alias("gram"), "n"),
        path_counts(leaves).select(*CONTEXT, F.lit("path").alias("kind"), "path", _null("string").alias("gram"), "n"),
        agg_path_counts(leaves).select(*CONTEXT, F.lit("agg_path").alias("kind"), F.col("agg_path").alias("path"),
                                       _null("string").alias("gram"), "n"),
        gram_counts(texts).select(*CONTEXT, F.concat(F.lit("gram"), F.col("size").cast("string")).alias("kind"),
                                  F.col("agg_path").alias("path"), "gram", "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def learn_moments(leaves: DataFrame, slots: DataFrame) -> DataFrame:
    """Number, string-length and whole-length moments in one long table."""
    def shaped(df, kind, path_col):
        return df.select(*CONTEXT, F.lit(kind).alias("kind"), F.col(path_col).alias("path"),
                         "n", "mean", "sd", _null("double").alias("total"))
    return (shaped(number_stats(leaves), "number", "agg_path")
            .unionByName(shaped(string_length_stats(leaves), "string_length", "agg_path"))
            .unionByName(shaped(whole_length_stats(slots), "whole_length", "slot")))


def rarity_moments(rarest: DataFrame) -> DataFrame:
    stats = rarity_stats(rarest)
    return stats.select(*CONTEXT, F.concat(F.lit("rarity"), F.col("size").cast("string")).alias("kind"),
                        F.col("slot").alias("path"), "n", "mean", "sd", "total")


def no_moments(spark: SparkSession) -> DataFrame:
    """The moments of a profile that has learned nothing."""
    texts = ", ".join(f"{c} string" for c in [*CONTEXT, "kind", "path"])
    return spark.createDataFrame([], f"{texts}, n long, mean double, sd double, total double")


def merge_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Additive upsert of two count tables; a key missing on one side counts 0."""
    return (a.select(*COUNT_COLUMNS).unionByName(b.select(*COUNT_COLUMNS))
            .groupBy(*CONTEXT, "kind", "path", "gram").agg(F.sum("n").alias("n")))


def merge_moments(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pool two moment tables without revisiting the data.

    n = na + nb, mean = (na ma + nb mb) / n and
    m2 = na sa^2 + nb sb^2 + (ma - mb)^2 na nb / n, sd = sqrt(m2 / n).
    Totals add.  A key present on one side passes through unchanged.
    """
    key = CONTEXT + ["kind", "path"]
    left = a.select(*key, *[F.col(c).alias(c + "_a") for c in ("n", "mean", "sd", "total")])
    right = b.select(*key, *[F.col(c).alias(c + "_b") for c in ("n", "mean", "sd", "total")])
    j = left.join(right, key, "full_outer")
    na, nb = F.col("n_a"), F.col("n_b")
    ma, mb, sa, sb = F.col("mean_a"), F.col("mean_b"), F.col("sd_a"), F.col("sd_b")
    n = na + nb
    both = na.isNotNull() & nb.isNotNull()
    mean = (na * ma + nb * mb) / n
    m2 = na * sa * sa + nb * sb * sb + (ma - mb) * (ma - mb) * na * nb / n
    total = F.when(F.col("total_a").isNull() & F.col("total_b").isNull(), _null("double")) \
             .otherwise(F.coalesce(F.col("total_a"), F.lit(0.0)) + F.coalesce(F.col("total_b"), F.lit(0.0)))
    return j.select(
        *key,
        F.when(both, n).otherwise(F.coalesce(na, nb)).alias("n"),
        F.when(both, mean).otherwise(F.coalesce(ma, mb)).alias("mean"),
        F.when(both, F.sqrt(m2 / n)).otherwise(F.coalesce(sa, sb)).alias("sd"),
        total.alias("total"))


def pool_moments(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Pool any number of moment rows per key (e.g. over instances)."""
    g = moments.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        F.sum(F.col("n") * F.col("sd") * F.col("sd")).alias("_within"), F.sum("total").alias("total"))
    spread = moments.select(*keys, F.col("n").alias("_ni"), F.col("mean").alias("_mi")) \
                    .join(g.select(*keys, F.col("mean").alias("_m")), keys) \
                    .groupBy(*keys).agg(F.sum(F.col("_ni") * (F.col("_mi") - F.col("_m")) ** 2).alias("_between"))
    return g.join(spread, keys).select(
        *keys, "n", "mean", F.sqrt((F.col("_within") + F.col("_between")) / F.col("n")).alias("sd"), "total")


def profile_report(counts: DataFrame, moments: DataFrame) -> DataFrame:
    """The profile as one long (context, kind, key, value) table."""
    num = moments.filter(F.col("kind") == "number")
    parts = [
        num.select(*CONTEXT, F.lit("number_mean").alias("kind"), F.col("path").alias("key"), F.col("mean").alias("value")),
        num.select(*CONTEXT, F.lit("number_sd").alias("kind"), F.col("path").alias("key"), F.col("sd").alias("value")),
        counts.filter(F.col("kind") == "path").select(*CONTEXT, F.lit("path_count").alias("kind"),
                                                      F.col("path").alias("key"), F.col("n").cast("double").alias("value")),
        counts.filter(F.col("kind").isin("gram1", "gram3")).select(
            *CONTEXT, F.concat(F.col("kind"), F.lit("_count")).alias("kind"),
            F.concat_ws("/", "path", "gram").alias("key"), F.col("n").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ProfileStore:
    """Profile versions on shared storage: ``<root>/<table>/version=<v>``.

    A batch reads the last complete version before its own and overwrites
    its own version, so a retried batch never counts twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/version={version:012d}"

    def save(self, version: int, counts: DataFrame, moments: DataFrame) -> None:
        store(counts.select(*COUNT_COLUMNS), self._path("counts", version), "overwrite")
        store(moments.select(*MOMENT_COLUMNS), self._path("moments", version), "overwrite")

    def versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/moments")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("version=") and fs.exists(done):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def load(self, version: int) -> tuple[DataFrame, DataFrame]:
        read = self.spark.read.parquet
        return read(self._path("counts", version)), read(self._path("moments", version))
