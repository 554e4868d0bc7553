"""Chat conversations as training windows with a loss mask.

Conversations are cut into windows of whole turns by the prefix sums of their
turns' token counts. Every later window repeats the conversation's system turn and
the last few turns before it, which carry no loss, so each assistant text is
learned exactly once. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import materialize

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows an opening bracket in the control strings of this and other common
# templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_TAILS = r"(\||/?s>|/?INST\]|/?SYS>>)"
_MARK = "\u001a"


def escape(text: Column) -> Column:
    """Put a mark behind the bracket of every control string, so that none is left."""
    return F.regexp_replace(text, rf"([<\[])({_MARK}*){_TAILS}", f"$1{_MARK}$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given: takes one mark out of every marked control string."""
    return F.regexp_replace(text, rf"([<\[]){_MARK}({_MARK}*){_TAILS}", "$1$2$3")


def token_count(text: Column) -> Column:
    """Words and single punctuation marks, plus the three markers of a turn."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")) + 3


def format_conversations(turns: DataFrame, budget: int = 1024, history_turns: int = 2,
                         history_budget: int = 256, tokens: Column | None = None) -> DataFrame:
    """Windows of each conversation: conv_id, window, text, n_tokens, n_turns, n_repeated and loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    taken by turn, then role, then text; repeated rows are turns of their own, and
    null roles and texts count as empty. All rows with a null conv_id are one conversation.
    ``tokens`` gives each turn's token count with its markers, such as a column of ``turns``
    filled by the tokenizer in use (null: 0); by default words and punctuation marks count.

    The first window takes the turns of the first ``budget`` tokens. Later ones repeat the
    first system turn and up to ``history_turns`` turns of at most ``history_budget`` tokens
    together, and their new turns share what the budget leaves; a turn that crosses from one
    such stretch into the next has its own window. A window exceeds the budget only if it is
    a single turn that is longer: what doesn't fit beside a long turn isn't repeated. ``loss``
    lists the (start, length) of new assistant texts in ``text``, in characters from 0.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    count = token_count(F.coalesce(F.col("text").cast("string"), F.lit(""))) if tokens is None else tokens
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(count.cast("bigint"), F.lit(0)).alias("tokens"))
    system = F.when(F.col("role") == "system", F.struct("n", "text", "tokens"))
    placed = (
        rows.withColumn("n", F.row_number().over(by_turn))
        .withColumn("to", F.sum("tokens").over(so_far))
        .withColumn("from", F.col("to") - F.col("tokens"))
        .withColumn("system", F.first(system, ignorenulls=True).over(
            by_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        # A system turn that fills the budget by itself is not repeated.
        .withColumn("kept", F.when(F.col("system.tokens") < budget, F.col("system.tokens")).otherwise(0))
        .withColumn("history", F.least(F.lit(history_budget), F.floor((budget - F.col("kept")) / 4)))
        .withColumn("room", budget - F.col("kept") - F.col("history"))
    )

    def stretch(at: Column) -> Column:
        return F.when(at < budget, F.lit(0)).otherwise(1 + F.floor((at - budget) / F.col("room")))

    crosses = stretch(F.col("to") - 1) > stretch(F.col("from"))
    placed = placed.withColumn("window", 2 * stretch(F.col("from")) + crosses.cast("int"))
    placed = placed.withColumn("opens", F.coalesce(F.lag("window").over(by_turn) != F.col("window"), F.lit(True)))
    # What a window's first turn leaves for history; below 0, not even the system turn fits.
    placed = placed.withColumn("spare", F.least("history", budget - F.col("kept") - F.col("tokens")))

    def copy(window: Column, repeated: bool, n="n", role=F.col("role"), text="text", tokens="tokens") -> Column:
        return F.struct(window.alias("window"), F.col(n).alias("n"), F.lit(repeated).alias("repeated"),
                        role.alias("role"), F.col(text).alias("text"), F.col(tokens).alias("tokens"))

    copies = [copy(F.col("window"), False),
              F.when(F.col("opens") & (F.col("system.n") < F.col("n")) & (F.col("kept") > 0) & (F.col("spare") >= 0),
                     copy(F.col("window"), True, "system.n", F.lit("system"), "system.text", "system.tokens"))]
    is_system = F.coalesce(F.col("system.n") == F.col("n"), F.lit(False))
    for ahead in range(1, history_turns + 1):
        distance = F.lead("from", ahead).over(by_turn) - F.col("from")
        copies.append(F.when(F.lead("opens", ahead).over(by_turn) & (distance <= F.lead("spare", ahead).over(by_turn)) & ~is_system,
                             copy(F.lead("window", ahead).over(by_turn), True)))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    pieces = (
        placed.withColumn("copies", F.array_compact(F.array(*copies)))
        .select("conv_id", F.explode("copies").alias("copy"))
        .select("conv_id", "copy.*")
        .withColumn("head", head).withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
    )
    up_to = Window.partitionBy("conv_id", "window").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("piece")).over(up_to) - F.length("piece") + F.length("head")
    learned = (F.col("role") == "assistant") & ~F.col("repeated")
    return (
        pieces.withColumn("loss", F.when(learned, F.struct(start.cast("bigint").alias("start"),
                                                           F.length("body").cast("bigint").alias("length"))))
        .groupBy("conv_id", "window").agg(
            F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("pieces"),
            F.sum("tokens").alias("n_tokens"), F.count("*").alias("n_turns"), F.count_if("repeated").alias("n_repeated"),
            F.array_sort(F.collect_list("loss")).alias("loss"))
        .select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"),
                "n_tokens", "n_turns", "n_repeated", "loss")
    )


def read_turns(text: Column, skip: Column) -> Column:
    """The (role, text) of a window's turns after the first ``skip`` ones."""
    parts = F.split(text, r"<\|turn\|>")
    parts = F.slice(parts, skip.cast("int") + 2, F.size(parts))
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, BODY, -1), END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the written windows back and sum up each conversation.

    Per conversation: the number of turns, the SHA-256 of role, line break, text, line
    break of every turn, the characters and SHA-256 of all texts under the loss mask, and
    the characters of its windows. A digest takes a conversation's text as a whole, so one
    row holds it.
    """
    windows = materialize(format_conversations(turns), "chat-windows")
    learned = F.transform("loss", lambda part: unescape(F.substr(
        F.col("text"), (part["start"] + 1).cast("int"), part["length"].cast("int"))))
    read = windows.select(
        "conv_id", "window", F.length("text").cast("bigint").alias("chars"), F.array_join(learned, "").alias("learned"),
        read_turns(F.col("text"), F.col("n_repeated")).alias("turns"))
    parts = read.select(
        "conv_id", "chars", F.size("turns").alias("n"), F.struct(
            "window", F.array_join(F.transform("turns", lambda t: F.concat(
                t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), "learned").alias("part"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list("part")).alias("parts"))
    loss = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
