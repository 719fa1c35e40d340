"""Payload operators: slots, typed leaves, character grams and observations.

Payloads are VARIANT values.  Flattening walks them with lateral
``variant_explode_outer`` joins, one per nesting level, in one narrow
pipeline: leaves pass through the deeper levels unchanged, so the input is
scanned once and no level is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.prepare import CALL_ID, CONTEXT
from callsift.session import fresh_output_dir

SLOT_KEY = CALL_ID + CONTEXT + ["slot"]
SLOT_KEY_FSET = SLOT_KEY + ["fset"]
GRAM_SIZES = (1, 3)
# Levels that all payloads are walked in one pass; deeper ones are stored
# and walked on in further passes.
PASS_LEVELS = 8

_SLOT_ARRAY = "array<struct<slot:string,value:variant>>"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _canonical_number_length(token: Column) -> Column:
    """Length of a number written as an integer when integral within 64 bits."""
    x = token.try_cast("double")
    integral = (F.floor(x) == x) & (F.abs(x) < F.lit(9.223372036854775e18))
    return F.when(integral, F.length(x.cast("decimal(38,0)").cast("string"))).otherwise(F.length(token))


def compact_json_length(text: Column) -> Column:
    """Code points of the canonical compact JSON of a value.

    ``to_json`` of a variant already sorts keys, drops white space and
    writes decimals without trailing zeros; only doubles come out in
    exponent form or with a trailing .0, so those tokens are re-measured in
    integer form when integral.
    """
    # Strings are matched as an unrolled loop, so long strings do not deepen the regex stack.
    tokens = F.regexp_extract_all(text, F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|(-?[0-9.]+E-?[0-9]+|-?[0-9]+\.0(?![0-9]))'), F.lit(1))
    exp_tokens = F.filter(tokens, lambda t: t != "")
    fix = F.aggregate(exp_tokens, F.lit(0),
                      lambda acc, t: acc + _canonical_number_length(t) - F.length(t))
    return F.length(text) + F.when(text.rlike(r"[0-9]E|\.0"), fix).otherwise(F.lit(0))


def shape_of(text: Column) -> Column:
    first = F.substring(text, 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array")
            .when(first == '"', "string").when(first.isin("t", "f"), "boolean")
            .when(first == "n", "null").otherwise("number"))


def explode_slots(calls: DataFrame) -> DataFrame:
    """One row per argument slot ('p0'...) and the result slot 'r' when the method returns.

    Expects profiled calls (prepared, with arguments and a context).  Keeps
    the call-level columns needed downstream: method, returns_string.
    """
    args = F.transform("params", lambda v, i: F.struct(F.concat(F.lit("p"), i.cast("string")).alias("slot"),
                                                       v.alias("value")))
    res = F.when(F.col("returns"), F.array(F.struct(F.lit("r").alias("slot"), F.col("result").alias("value"))))
    slots = calls.select(*CALL_ID, *CONTEXT, "method", "returns_string",
                         F.explode(F.concat(args, F.coalesce(res, F.array().cast(_SLOT_ARRAY)))).alias("s"))
    text = F.to_json(F.col("s.value"))
    out = slots.select(*CALL_ID, *CONTEXT, F.col("s.slot").alias("slot"), F.col("s.value").alias("value"),
                       shape_of(text).alias("shape"), compact_json_length(text).alias("whole_len"),
                       "method", "returns_string")
    return out.withColumn("fset", feature_set(F.col("slot"), F.col("shape"), F.col("returns_string")))


def nesting_depth(value: Column) -> Column:
    """Levels of objects and arrays inside a value (0 for a scalar).

    Counted on the compact JSON text: strings are removed (as an unrolled
    loop, so long strings do not deepen the regex stack), then every '[' or
    '{' opens a level and every ']' or '}' closes one.
    """
    text = F.regexp_replace(F.to_json(value), r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    brackets = F.regexp_replace(text, r"[^\[\]{}]", "")
    steps = F.transform(F.split(brackets, ""), lambda c: F.when(c.isin("[", "{"), 1).when(c.isin("]", "}"), -1)
                        .otherwise(0))
    walk = F.aggregate(steps, F.struct(F.lit(0).alias("d"), F.lit(0).alias("m")),
                       lambda acc, x: F.struct((acc["d"] + x).alias("d"), F.greatest(acc["m"], acc["d"] + x).alias("m")))
    return walk["m"]


def feature_set(slot: Column, shape: Column, returns_string: Column) -> Column:
    """Which features a slot gets: 'object' (six), 'string' (three), 'number' (one) or 'none'.

    Arguments follow their JSON shape.  The result follows the declared
    return type for strings, its JSON shape for numbers, and gets the
    object features otherwise (booleans and 'NULL' included).
    """
    arg = (F.when(shape.isin("object", "array", "null"), "object")
           .when(shape == "string", "string").when(shape == "number", "number").otherwise("none"))
    res = F.when(returns_string, "string").when(shape == "number", "number").otherwise("object")
    return F.when(slot == "r", res).otherwise(arg)


def _escape_key(key: Column) -> Column:
    return F.replace(F.replace(F.replace(key, F.lit("%"), F.lit("%25")), F.lit("_"), F.lit("%5F")),
                     F.lit("/"), F.lit("%2F"))


def _descend(level: DataFrame, levels: int) -> DataFrame:
    """Replace nested nodes by their children, so many levels down; leaves pass through."""
    spark = level.sparkSession
    for _ in range(levels):
        child = spark.tvf.variant_explode_outer(F.col("node").outer())
        nxt = level.lateralJoin(child.select(F.col("pos").alias("_pos"), F.col("key").alias("_key"),
                                             F.col("value").alias("_value")))
        is_leaf = F.col("_pos").isNull()
        from_object = F.col("_key").isNotNull()
        level = nxt.select(
            *SLOT_KEY,
            F.when(is_leaf, F.col("path"))
             .when(from_object, F.concat_ws("_", "path", _escape_key(F.col("_key"))))
             .otherwise(F.concat_ws("_", "path", F.col("_pos").cast("string"))).alias("path"),
            F.when(is_leaf | ~from_object, F.col("agg_path"))
             .otherwise(F.concat_ws("_", "agg_path", _escape_key(F.col("_key")))).alias("agg_path"),
            F.when(is_leaf, F.col("node")).otherwise(F.col("_value")).alias("node"),
        )
    return level


def _leaves(level: DataFrame) -> DataFrame:
    kind_text = F.schema_of_variant("node")
    kind = (F.when(kind_text == "STRING", "string").when(kind_text == "BOOLEAN", "boolean")
            .when(kind_text.rlike(_NUMERIC_TYPES), "number"))
    return level.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        *SLOT_KEY, "path", "agg_path", "kind",
        F.when(F.col("kind") == "string", F.variant_get("node", "$", "string")).alias("str"),
        F.when(F.col("kind") == "number", F.variant_get("node", "$", "double")).alias("num"))


def flatten_payloads(slots: DataFrame) -> DataFrame:
    """One row per non-null string, number or boolean leaf of every slot, at any depth.

    path joins the slot, escaped object keys and array indexes with '_';
    agg_path is the same without array indexes.  Slots nested deeper than
    one pass reaches are walked apart from the others, pass by pass, so that
    a single deep message does not lengthen the plan for all.
    """
    spark = slots.sparkSession
    start = slots.select(*SLOT_KEY, F.col("slot").alias("path"), F.col("slot").alias("agg_path"),
                         F.col("value").alias("node"))
    # Most values have too few brackets to be deep, which is told faster than their depth.
    text = F.to_json("node")
    deep = (F.length(text) - F.length(F.translate(text, "[{", "")) > PASS_LEVELS) & (nesting_depth(F.col("node")) > PASS_LEVELS)
    folder = fresh_output_dir(spark, "deep-payloads")
    start.filter(deep).write.parquet(f"{folder}/0")
    rest, step = spark.read.parquet(f"{folder}/0"), 0
    if not rest.head(1):
        return _leaves(_descend(start, PASS_LEVELS))
    found = _leaves(_descend(start.filter(~deep), PASS_LEVELS))
    while rest.head(1):
        step += 1
        _descend(rest, PASS_LEVELS).write.parquet(f"{folder}/{step}")
        walked = spark.read.parquet(f"{folder}/{step}")
        found = found.unionByName(_leaves(walked))
        rest = walked.filter(nesting_depth(F.col("node")) > 0)
    return found


def _grams_of(strings: Column, size: Column) -> Column:
    """Distinct grams of an array of non-empty strings.

    Each string is cut into its characters first: taking a substring would
    count them anew from the start, for every gram.
    """
    def grams(characters: Column) -> Column:
        return F.transform(characters, lambda _, i: F.array_join(F.slice(characters, i + 1, size), ""))

    cut = F.transform(strings, lambda s: F.regexp_extract_all(s, F.lit("(?s)."), F.lit(0)))
    return F.array_distinct(F.flatten(F.transform(cut, grams)))


def once_per_call(leaves: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``cols`` counted once per call.

    A leaf outside any array (path == agg_path) is the only leaf of its
    aggregated path in its call, so only leaves inside arrays need the
    deduplicating shuffle.
    """
    single = leaves.filter(F.col("path") == F.col("agg_path")).select(*cols)
    in_arrays = leaves.filter(F.col("path") != F.col("agg_path")).select(*cols).distinct()
    return single.unionByName(in_arrays)


def call_texts(leaves: DataFrame) -> DataFrame:
    """The texts of each call under each aggregated path: slot key, agg_path, ``texts`` (distinct, sorted) and ``text_key``.

    ``text_key`` is the same wherever a context shows the same texts under the
    same path, so that what holds for all of them is worked out once.  Array
    siblings are gathered for each call, a group bounded by one payload.
    """
    strings = leaves.filter((F.col("kind") == "string") & (F.length("str") > 0))
    single = strings.filter(F.col("path") == F.col("agg_path")).select(*SLOT_KEY, "agg_path", F.array("str").alias("texts"))
    siblings = (strings.filter(F.col("path") != F.col("agg_path"))
                .groupBy(*SLOT_KEY, "agg_path").agg(F.sort_array(F.collect_set("str")).alias("texts")))
    key = F.unhex(F.md5(F.to_json(F.struct(*CONTEXT, "agg_path", "texts")).cast("binary")))
    return single.unionByName(siblings).withColumn("text_key", key)


def dealt_out(texts: DataFrame) -> DataFrame:
    """Rows with ``texts`` in as many parts as shuffles have: cutting a text is much work for little data, which adaptive execution would leave to a few tasks."""
    return texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "agg_path", "texts")


def char_grams(texts: DataFrame, sizes: tuple[int, ...] = GRAM_SIZES) -> DataFrame:
    """Replace ``texts`` by one row for each distinct character gram in them and its ``size``.

    Grams start at every code point; tails shorter than the size are included.
    """
    kept = [c for c in texts.columns if c != "texts"]
    sized = texts.select(*kept, "texts", F.explode(F.array(*[F.lit(s) for s in sizes])).alias("size"))
    return sized.select(*kept, "size", F.explode(_grams_of(F.col("texts"), F.col("size"))).alias("gram"))


def observations(slots: DataFrame, leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """The set of facts of each call: paths, grams, numbers, string and whole lengths.

    Paths, grams and whole lengths are already unique per call; only facts
    of leaves inside arrays are deduplicated.
    """
    base = CALL_ID + CONTEXT
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")

    def facts(df, kind, path, gram, value):
        return df.select(*base, F.lit(kind).alias("kind"), path.alias("path"), gram.alias("gram"), value.alias("value"))

    numbers = leaves.filter(F.col("kind") == "number")
    strings = leaves.filter(F.col("kind") == "string").withColumn("len", F.length("str").cast("double"))
    parts = [
        facts(leaves, "path", F.col("path"), null_s, null_d),
        facts(once_per_call(leaves, base + ["agg_path"]), "agg_path", F.col("agg_path"), null_s, null_d),
        char_grams(texts).select(*base, F.concat(F.lit("gram"), F.col("size").cast("string")).alias("kind"),
                     F.col("agg_path").alias("path"), "gram", null_d.alias("value")),
        facts(once_per_call(numbers, base + ["agg_path", "num"]), "number",
              F.col("agg_path"), null_s, F.col("num")),
        facts(once_per_call(strings, base + ["agg_path", "len"]), "string_length",
              F.col("agg_path"), null_s, F.col("len")),
        facts(slots, "whole_length", F.col("slot"), null_s, F.col("whole_len").cast("double")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
