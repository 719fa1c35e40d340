"""Call preparation: scope, arguments, return kinds, outcomes, contexts, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = ["sw_id", "cx_id", "call_stack_id"]
CALL_ID = ["topic", "partition_id", "msg_offset"]

# Substrings of a signature that mark a numeric return (plain, case-sensitive).
NUMBER_RETURN_MARKS = ["int ", "float ", "double "]
STRING_RETURN_MARK = "java.lang.String "


def drop_parameterless(calls: DataFrame) -> DataFrame:
    """Calls with at least one argument; the profile cannot use the others."""
    return calls.filter(F.col("n_params") > 0)


def _before_open_paren(method: Column, mark: str) -> Column:
    pos = F.instr(method, mark)            # 1-based, 0 when absent
    q = F.instr(method, "(")
    return (pos > 1) & (pos < q)


def return_flags(method: Column) -> tuple[Column, Column, Column]:
    q = F.instr(method, "(")
    lt, br = F.instr(method, "<"), F.instr(method, "[")
    generic_or_array = ((lt > 0) & (lt < q)) | ((br > 0) & (br < q))
    is_string = _before_open_paren(method, STRING_RETURN_MARK)
    is_number = F.lit(False)
    for mark in NUMBER_RETURN_MARKS:
        is_number = is_number | _before_open_paren(method, mark)
    returns = ~method.contains(" void ")
    returns_string = F.when(generic_or_array, False).otherwise(is_string)
    returns_number = F.when(generic_or_array, False).otherwise(~is_string & is_number)
    return returns, returns_string, returns_number


def classify_returns(calls: DataFrame) -> DataFrame:
    """Add returns, returns_string and returns_number derived from the signature."""
    returns, returns_string, returns_number = return_flags(F.col("method"))
    return (calls.withColumn("returns", returns)
                 .withColumn("returns_string", returns_string)
                 .withColumn("returns_number", returns_number))


def _json(text: str) -> Column:
    return F.parse_json(F.lit(text))


def normalize_outcomes(calls: DataFrame) -> DataFrame:
    """Normalized result and duration; expects the return flags."""
    result = (F.when(~F.col("returns"), F.lit(None).cast("variant"))
              .when(F.col("exception"), F.when(F.col("returns_number"), _json("0")).otherwise(_json('"NULL"')))
              .when(F.is_variant_null("result"), _json('"NULL"'))
              .otherwise(F.col("result")))
    return (calls.withColumn("result", result)
                 .withColumn("duration_ms", F.col("end_ms") - F.col("start_ms")))


def frames_digest(frames: Column) -> Column:
    """Lower-case hex SHA-512 of every frame followed by a newline."""
    text = F.concat_ws("", F.transform(frames, lambda f: F.concat(f, F.lit("\n"))))
    return F.sha2(text, 512)


def assign_contexts(calls: DataFrame) -> DataFrame:
    """Context columns: instance '1' by default, call stack from frames if absent."""
    stack = F.coalesce(F.col("call_stack_id"),
                       F.when(F.col("frames").isNotNull(), frames_digest(F.col("frames"))))
    return (calls.withColumn("cx_id", F.coalesce(F.col("cx_id"), F.lit("1")))
                 .withColumn("call_stack_id", stack))


def prepare_calls(calls: DataFrame) -> DataFrame:
    """Contexts, return flags and normalized outcomes, as the monitor needs them."""
    return normalize_outcomes(classify_returns(assign_contexts(calls)))


def profiled_calls(calls: DataFrame) -> DataFrame:
    """Prepared calls that belong to a context and have arguments."""
    return drop_parameterless(prepare_calls(calls)).filter(F.col("call_stack_id").isNotNull())


def request_verdict() -> Column:
    return (F.when(~F.col("headers_ok"), "Genuine")
            .when(F.col("user_agent").eqNullSafe(F.lit("JMeter")), "Genuine")
            .otherwise("Malicious"))


def label_requests(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Attach each call's request verdict: Genuine, Malicious or null.

    Calls without a tag skip the join, so a large share of untagged calls
    does not pile up in one shuffle partition.
    """
    req = requests.select("tag", request_verdict().alias("label"))
    tagged = calls.filter(F.col("tag").isNotNull()).join(req, "tag", "left")
    untagged = calls.filter(F.col("tag").isNull()).withColumn("label", F.lit(None).cast("string"))
    return tagged.unionByName(untagged)


def method_parts(method: Column) -> tuple[Column, Column]:
    """(class, simple name) of the last space-separated word before '('."""
    name = F.substring_index(F.substring_index(method, "(", 1), " ", -1)
    cls = F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)
    simple = F.substring_index(name, ".", -1)
    return cls, simple


def select_scope(calls: DataFrame, scope: DataFrame) -> DataFrame:
    """Calls that the configured scope of their software and instance watches.

    The scope table has one row per software instance and does not grow
    with the data, so it is broadcast.
    """
    cls, simple = method_parts(F.col("method"))
    c = calls.withColumn("_class", cls).withColumn("_simple", simple) \
             .withColumn("_cx", F.coalesce(F.col("cx_id"), F.lit("1")))
    cfg = scope.select(
        F.col("swid").alias("_swid"), F.coalesce(F.col("cxid"), F.lit("1")).alias("_cfg_cx"),
        F.col("ignore").alias("_ignore"), F.col("apply").alias("_apply"))

    def any_of(arr, pred):
        return F.coalesce(F.exists(arr, pred), F.lit(False))

    ignored = any_of(F.col("_ignore"), lambda p: F.col("_class").startswith(p))
    in_package = any_of(F.col("_apply.packages"), lambda p: F.col("_class").startswith(p))

    def method_ok(m):
        arity_ok = (m["parameters"] == 0) | (m["parameters"] == F.col("n_params"))
        return (m["name"] == F.col("_simple")) & arity_ok

    in_class = any_of(F.col("_apply.classes"), lambda k: (k["name"] == F.col("_class")) & (
        k["methods"].isNull() | any_of(k["methods"], method_ok)))
    cond = ((F.col("sw_id") == F.col("_swid")) & (F.col("_cx") == F.col("_cfg_cx"))
            & F.col("method").startswith("public ") & (F.col("n_params") > 0)
            & ~ignored & (in_package | in_class))
    return c.join(F.broadcast(cfg), cond, "left_semi").drop("_class", "_simple", "_cx")
