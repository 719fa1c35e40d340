"""Chat transcripts as training examples, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it as
context, then the reply, which alone is trained on.  Turns that no reply
follows form one more example with nothing to train on, so that a formatted
conversation always holds all its turns.

The template writes a turn as ``<|im_start|>role\\ntext<|im_end|>\\n``.
Control strings inside a text get a backslash after their ``<``, one more
where backslashes stand there already, so a text can never close its turn
and reading back restores it exactly.  Roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_examples(turns: DataFrame) -> DataFrame:
    """Training examples of all conversations in rows of (conv_id, turn, role, text).

    Returns (conv_id, example, formatted, loss_start, loss_chars): the loss
    mask covers ``loss_chars`` characters of ``formatted`` from the 0-based
    ``loss_start`` on, 0 characters in an example without a reply.

    Null roles and texts count as empty.  Turns come in the order of
    ``turn``, nulls first, ties by role and text; repeated rows stay
    repeated.  An example is one row and so is a conversation, which has to
    fit into a task's memory as it has to fit into a model's context.
    """
    text, role = escape(F.coalesce("text", F.lit(""))), F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    conversations = (turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head")).alias("t"))
                     .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    is_reply = lambda t: t["role"] == ASSISTANT
    last = F.size("turns") - 1
    # A reply ends an example; so does the last turn, whoever speaks.
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: is_reply(F.get("turns", i)) | (i == last))
    marked = F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END)))
    target = F.get("turns", F.col("end"))
    trained = F.when(is_reply(target), F.char_length(target["text"])).otherwise(0)
    return (conversations.select("conv_id", "turns", marked.alias("marked"), F.posexplode(ends).alias("example", "end"))
            .select("conv_id", "example", F.array_join(F.slice("marked", 1, F.col("end") + 1), "").alias("formatted"),
                    trained.alias("loss_chars"))
            .select("conv_id", "example", "formatted",
                    (F.char_length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars"))


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that an example was made of."""
    # What follows the last end mark is empty.
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)
    body = lambda p: F.substring(p, len(START) + 1, F.length(p))
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.substring_index(body(p), "\n", 1)).alias("role"),
        unescape(F.substring(body(p), F.instr(body(p), "\n") + 1, F.length(p))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back: each conversation's turns and all text under the loss mask, as digests."""
    loss = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars")))
    whole = examples.select("conv_id", "example", "formatted", loss.alias("loss"), F.char_length("formatted").alias("size"))
    joined = (whole.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"), F.sum("size").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "").alias("loss"))
        .withColumn("turns", read_turns(F.col("formatted"))))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return joined.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(told).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"), "formatted_chars")
