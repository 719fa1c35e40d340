"""Features: deviations of each call's slots from the learned profile.

Each profile lookup is a left equi-join on (context, path...).  The
profile tables are planned as shuffle joins; adaptive execution turns a
join into a broadcast at run time when the profile side is small, so the
size check is made on the real data and larger profiles still work.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.scoring import SUSPECT_Z, zscore
from callsift.operators import grams as G
from callsift.operators import profile as P
from callsift.operators.payload import GRAM_SIZES, SLOT_KEY, SLOT_KEY_FSET
from callsift.operators.prepare import CALL_ID, CONTEXT
from callsift.session import materialize, store


@dataclass
class Profile:
    """Long count and moment tables (see :mod:`callsift.operators.profile`).

    ``rarest`` optionally holds the rarest-gram table of the calls the
    profile was fitted on; it depends on the counts only, so records of
    those same calls reuse it instead of joining the grams again.
    """
    counts: DataFrame
    moments: DataFrame
    rarest: DataFrame | None = None

    def count_kind(self, kind: str, path_as: str = "path") -> DataFrame:
        return self.counts.filter(F.col("kind") == kind).select(*CONTEXT, F.col("path").alias(path_as), "gram", "n")

    def moment_kind(self, kind: str, path_as: str = "path") -> DataFrame:
        return self.moments.filter(F.col("kind") == kind).select(
            *CONTEXT, F.col("path").alias(path_as), "n", "mean", "sd", "total")


def _size_of_kind(kind: Column) -> Column:
    """Gram size encoded in a kind such as 'gram3' or 'rarity1'."""
    return F.when(kind.endswith("1"), F.lit(1)).when(kind.endswith("3"), F.lit(3))


def path_rarity(slots: DataFrame, leaves: DataFrame, profile: Profile) -> DataFrame:
    """Smallest path count among a slot's leaves over N; 1 without leaves."""
    pc = profile.count_kind("path").select(*CONTEXT, "path", F.col("n").alias("_pn"))
    total = profile.count_kind("context").select(*CONTEXT, F.col("n").alias("_N"))
    lowest = (leaves.select(*SLOT_KEY, "path").join(pc, CONTEXT + ["path"], "left")
              .groupBy(*SLOT_KEY).agg(F.min(F.coalesce(F.col("_pn"), F.lit(0))).alias("_min")))
    j = slots.select(*SLOT_KEY_FSET).join(lowest, SLOT_KEY, "left").join(total, CONTEXT, "left")
    f = (F.when(F.col("_min").isNull(), F.lit(1.0))
         .when(F.coalesce(F.col("_N"), F.lit(0)) == 0, F.lit(0.0))
         .otherwise(F.col("_min") / F.col("_N")))
    return j.select(*SLOT_KEY_FSET, f.alias("f"))


def gram_count_table(profile: Profile) -> DataFrame:
    return (profile.counts.filter(F.col("kind").isin("gram1", "gram3"))
            .select(*CONTEXT, F.col("path").alias("agg_path"),
                    _size_of_kind(F.col("kind")).alias("size"), "gram", F.col("n").alias("_gn")))


def rarest_gram(slots: DataFrame, texts: DataFrame, profile: Profile, common: pd.DataFrame | None = None) -> DataFrame:
    """Least-counted gram per slot and size, and its frequency within its aggregated path.

    Ties go to the smallest (agg_path, gram).  A slot without grams of a
    size has f = 1 and null gram columns.  Texts that many calls share are
    looked up once.  ``common``, the profile's most frequent grams, spares
    looking them up for every text.
    """
    gc = G.numbered(gram_count_table(profile))
    apc = profile.count_kind("agg_path", "agg_path").select(*CONTEXT, "agg_path", F.col("n").alias("_an"))
    once = G.with_place(texts.select(*CONTEXT, "agg_path", "texts", "text_key").distinct()).join(apc, CONTEXT + ["agg_path"], "left")
    once = materialize(once.select("text_key", *G.PLACE_COLUMNS, "texts", "_an", F.monotonically_increasing_id().alias("uid")))
    # Gram counts grow with the data: never broadcast them, whatever the estimate says.
    cand = G.candidates(once, common).join(gc.hint("merge"), [*G.PLACE_COLUMNS, "number"], "left")
    # Both sizes share a row until the end, so that texts and slots are moved once.
    size, found = G.gram_size(F.col("number")), F.struct(F.coalesce("_gn", F.lit(0)).alias("_gn"), "number")
    rarest = (cand.groupBy("uid").agg(*[F.min(F.when(size == s, found)).alias(f"_r{s}") for s in GRAM_SIZES])
              .join(once.select("uid", "text_key", "_an"), "uid")
              .select("text_key", "_an", *[F.when(F.col(f"_r{s}").isNotNull(), F.struct(F.col(f"_r{s}._gn"), G.gram_text(F.col(f"_r{s}.number")).alias("gram")))
                                           .alias(f"_r{s}") for s in GRAM_SIZES]))
    best = (texts.select(*SLOT_KEY, "agg_path", "text_key").join(rarest, "text_key").groupBy(*SLOT_KEY)
            .agg(*[F.min(F.when(F.col(f"_r{s}").isNotNull(), F.struct(F.col(f"_r{s}._gn"), "agg_path", F.col(f"_r{s}.gram"), "_an"))).alias(f"_b{s}")
                   for s in GRAM_SIZES]))
    sized = F.explode(F.array(*[F.struct(F.lit(s).alias("size"), F.col(f"_b{s}").alias("b")) for s in GRAM_SIZES]))
    out = slots.select(*SLOT_KEY_FSET).join(best, SLOT_KEY, "left").select(*SLOT_KEY_FSET, sized.alias("_s"))
    f = (F.when(F.col("_s.b").isNull(), F.lit(1.0))
         .when(F.coalesce(F.col("_s.b._an"), F.lit(0)) > 0, F.col("_s.b._gn") / F.col("_s.b._an")).otherwise(F.lit(0.0)))
    return out.select(*SLOT_KEY_FSET, "_s.size", "_s.b.agg_path", "_s.b.gram", F.col("_s.b._gn").cast("bigint").alias("n"), f.alias("f"))


def rarity_variation(rarest: DataFrame, profile: Profile) -> DataFrame:
    """z of each slot's rarest-gram frequency against the context's rarity statistics."""
    stats = (profile.moments.filter(F.col("kind").isin("rarity1", "rarity3"))
             .select(*CONTEXT, F.col("path").alias("slot"), _size_of_kind(F.col("kind")).alias("size"),
                     F.col("mean").alias("_mean"), F.col("sd").alias("_sd")))
    j = rarest.join(stats, CONTEXT + ["slot", "size"], "left")
    return j.select(*SLOT_KEY_FSET, "size", "agg_path", "gram", "f",
                    zscore(F.col("f"), F.col("_mean"), F.col("_sd")).alias("z"))


def leaf_variations(leaves: DataFrame, profile: Profile) -> DataFrame:
    """(call id, agg_path, z) of every number and string length, against its path in the same context."""
    def of_kind(kind: str, stats: str, x: Column) -> DataFrame:
        return _scored_leaves(leaves, profile.moment_kind(stats, "agg_path"), kind, x).select(*CALL_ID, "agg_path", F.col("_z").alias("z"))
    return (of_kind("number", "number", F.col("num"))
            .unionByName(of_kind("string", "string_length", F.length("str").cast("double"))))


def _scored_leaves(leaves: DataFrame, stats: DataFrame, kind: str, x: Column) -> DataFrame:
    st = stats.select(*CONTEXT, "agg_path", F.col("mean").alias("_mean"), F.col("sd").alias("_sd"))
    return (leaves.filter(F.col("kind") == kind).join(st, CONTEXT + ["agg_path"], "left")
            .withColumn("_z", zscore(x, F.col("_mean"), F.col("_sd"))))


def _max_leaf_variation(slots: DataFrame, leaves: DataFrame, stats: DataFrame, kind: str, x: Column) -> DataFrame:
    best = _scored_leaves(leaves, stats, kind, x).groupBy(*SLOT_KEY).agg(F.min(F.struct((-F.col("_z")).alias("nz"), "agg_path")).alias("_b"))
    j = slots.select(*SLOT_KEY_FSET).join(best, SLOT_KEY, "left")
    top = -F.col("_b.nz")
    return j.select(*SLOT_KEY_FSET,
                    F.when(top > 1, top).otherwise(F.lit(0.5)).alias("z"),
                    F.when(top > SUSPECT_Z, F.col("_b.agg_path")).alias("agg_path"))


def string_length_variation(slots: DataFrame, leaves: DataFrame, profile: Profile) -> DataFrame:
    """Largest string-length z of a slot above 1 (else 0.5), with its path when above 3."""
    return _max_leaf_variation(slots, leaves, profile.moment_kind("string_length", "agg_path"),
                               "string", F.length("str").cast("double"))


def number_variation(slots: DataFrame, leaves: DataFrame, profile: Profile) -> DataFrame:
    """Largest number z of a slot above 1 (else 0.5), with its path when above 3."""
    return _max_leaf_variation(slots, leaves, profile.moment_kind("number", "agg_path"), "number", F.col("num"))


def whole_length_variation(slots: DataFrame, profile: Profile) -> DataFrame:
    """Plain z of each slot's compact JSON length."""
    st = profile.moment_kind("whole_length", "slot").select(*CONTEXT, "slot", F.col("mean").alias("_mean"),
                                                            F.col("sd").alias("_sd"))
    j = slots.select(*SLOT_KEY_FSET, "whole_len").join(st, CONTEXT + ["slot"], "left")
    return j.select(*SLOT_KEY_FSET, zscore(F.col("whole_len").cast("double"), F.col("_mean"), F.col("_sd")).alias("z"))


def smooth_rarity(rarest: DataFrame, profile: Profile) -> DataFrame:
    """Rarest-gram count capped by the floor of the summed past frequencies."""
    stats = (profile.moments.filter(F.col("kind").isin("rarity1", "rarity3"))
             .select(*CONTEXT, F.col("path").alias("slot"), _size_of_kind(F.col("kind")).alias("size"),
                     F.col("total").alias("_total")))
    j = rarest.filter(F.col("gram").isNotNull()).join(stats, CONTEXT + ["slot", "size"], "left")
    smoothed = F.when(F.col("_total").isNull(), F.col("n")) \
                .otherwise(F.least(F.col("n"), F.floor("_total").cast("bigint")))
    return j.select(*SLOT_KEY, "size", "n", smoothed.alias("n_smoothed"))


def fit_profile(calls: DataFrame, slots: DataFrame, leaves: DataFrame, texts: DataFrame) -> Profile:
    """Two passes over the same calls: counts and moments, then rarity statistics."""
    counts = P.learn_counts(calls, leaves, texts)
    first = Profile(counts, P.learn_moments(leaves, slots))
    rarest = rarest_gram(slots, texts, first)
    return Profile(counts, first.moments.unionByName(P.rarity_moments(rarest)))


def fit_and_store(calls: DataFrame, slots: DataFrame, leaves: DataFrame, texts: DataFrame, folder: str) -> Profile:
    """``fit_profile`` with each pass written before the next reads it."""
    counts = store(P.learn_counts(calls, leaves, texts), f"{folder}/counts", "overwrite")
    first = Profile(counts, store(P.learn_moments(leaves, slots), f"{folder}/first_moments", "overwrite"))
    common = G.most_common(G.numbered(gram_count_table(first)))
    rarest = store(rarest_gram(slots, texts, first, common), f"{folder}/rarest", "overwrite")
    moments = store(first.moments.unionByName(P.rarity_moments(rarest)), f"{folder}/moments", "overwrite")
    return Profile(counts, moments, rarest)


def _arg_index(slot: Column) -> Column:
    return F.substring(slot, 2, 10)


def _entries(df: DataFrame, suffix: str, value: Column, code: int | None, flag_value: Column | None,
             where: Column) -> DataFrame:
    is_arg = F.col("slot") != "r"
    if code is None:
        skey, sval = F.lit(None).cast("string"), F.lit(None).cast("string")
    else:
        flagged = is_arg & (value > SUSPECT_Z)
        skey = F.when(flagged, F.concat(_arg_index(F.col("slot")), F.lit(f"_{code}")))
        sval = F.when(flagged, flag_value)
    return df.filter(where).select(*CALL_ID, F.concat(F.col("slot"), F.lit("_" + suffix)).alias("name"),
                                   value.cast("double").alias("value"), skey.alias("skey"), sval.alias("sval"))


def feature_entries(slots: DataFrame, leaves: DataFrame, texts: DataFrame, profile: Profile) -> DataFrame:
    """Long table (call, feature name, value, suspect key, suspect value)."""
    obj, strg, num = (F.col("fset") == "object"), (F.col("fset") == "string"), (F.col("fset") == "number")
    wl = whole_length_variation(slots, profile)
    pr = path_rarity(slots, leaves, profile)
    rarest = profile.rarest if profile.rarest is not None else rarest_gram(slots, texts, profile)
    rv = rarity_variation(rarest, profile)
    sl = string_length_variation(slots, leaves, profile)
    nv = number_variation(slots, leaves, profile)
    gram_blame = F.coalesce(F.concat(F.col("agg_path"), F.lit("/"), F.col("gram")), F.lit(""))
    empty = F.lit("")
    parts = [
        _entries(wl, "length_variation", F.col("z"), 5, empty, obj),
        _entries(pr, "path_min_f", F.col("f"), None, None, obj),
        _entries(rv.filter(F.col("size") == 1), "min_if1_variation", F.col("z"), 21, gram_blame, obj | strg),
        _entries(rv.filter(F.col("size") == 3), "min_if3_variation", F.col("z"), 23, gram_blame, obj | strg),
        _entries(sl, "max_string_length_variation", F.col("z"), 3, F.col("agg_path"), obj),
        _entries(sl, "length_variation", F.col("z"), 3, empty, strg),
        _entries(nv, "max_number_variation", F.col("z"), 4, F.col("agg_path"), obj),
        _entries(nv, "number_variation", F.col("z"), 4, empty, num),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def no_entries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "topic string, partition_id int, msg_offset long, name string, value double, skey string, sval string")


RECORD_HEAD = CALL_ID + CONTEXT + ["method", "tag", "label"]


def assemble_records(calls: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per call with its feature map and suspect map (one shuffle on the call key)."""
    call_rows = calls.select(*RECORD_HEAD, *[F.lit(None).cast(t).alias(c) for c, t in
                                             (("name", "string"), ("value", "double"), ("skey", "string"), ("sval", "string"))])
    entry_rows = entries.select(*CALL_ID, *[F.lit(None).cast("string").alias(c) for c in RECORD_HEAD[3:]],
                                "name", "value", "skey", "sval")
    rows = call_rows.unionByName(entry_rows)
    g = rows.groupBy(*CALL_ID).agg(
        *[F.max(c).alias(c) for c in RECORD_HEAD[3:]],
        F.max(F.when(F.col("name").isNull(), F.lit(1))).alias("_is_call"),
        F.collect_list(F.when(F.col("name").isNotNull(), F.struct("name", "value"))).alias("_rec"),
        F.collect_list(F.when(F.col("skey").isNotNull(), F.struct("skey", "sval"))).alias("_sus"))
    return g.filter(F.col("_is_call") == 1).select(
        *RECORD_HEAD,
        F.map_from_entries(F.array_sort("_rec")).cast("map<string,double>").alias("record"),
        F.map_from_entries(F.array_sort("_sus")).cast("map<string,string>").alias("suspects"))


def feature_records(calls: DataFrame, slots: DataFrame, leaves: DataFrame, texts: DataFrame,
                    profile: Profile) -> DataFrame:
    """Named feature record and suspects of every call.

    ``calls`` are profiled calls with their label (see ``label_requests``).
    """
    return assemble_records(calls, feature_entries(slots, leaves, texts, profile))


def flag_suspects(records: DataFrame) -> DataFrame:
    """One row per call and suspect entry."""
    return records.select(*CALL_ID, F.explode("suspects").alias("suspect_key", "suspect_value"))
