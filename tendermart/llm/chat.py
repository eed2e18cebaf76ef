"""Chat logs folded into final messages and formatted for training.

A chat service logs events, not messages: an answer arrives as streamed pieces, a
user rewrites a question, an answer is generated anew. The log is folded by
conversation and sequence into the messages as they stand at its end; these are
rendered with turn marks, and the answers are marked as what the loss counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# What may follow "<" or "[" in the control strings of common chat templates.
CONTROL_TAILS = (r"\|", r"/?s>", r"/?INST\]", r"</?SYS>>", r"(?:start|end)_of_turn>")
_AHEAD = f"(?={'|'.join(CONTROL_TAILS)})"


def escape(text: Column) -> Column:
    r"""Break every control string with a backslash after its first character;
    one that is broken already gets one more, so `unescape` restores any text."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_AHEAD}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_AHEAD}", "$1$2")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, message_id, role, text) of a chat log.

    `events` has conv_id, seq, message_id, kind, role and text. Kinds: `start` opens
    a message with a first text; `delta` appends to it; `edit` replaces its text;
    `regenerate` does so too and takes back all messages opened since. A null text
    or role counts as empty. `position` is the seq at which a message was opened;
    events of one message with equal seq apply in order of their text.
    """
    text = F.coalesce("text", F.lit(""))
    anew = F.col("kind") != "delta"
    pieces = F.array_sort(F.collect_list(F.struct("seq", text.alias("text"))))
    messages = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("position"),
        F.coalesce(F.min_by("role", F.when(F.col("kind") == "start", F.col("seq"))), F.lit("")).alias("role"),
        F.max(F.when(anew, F.col("seq"))).alias("since"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"),
        pieces.alias("pieces"))
    earlier = (Window.partitionBy("conv_id").orderBy("position", "message_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    standing = F.coalesce(F.max("regenerated").over(earlier) < F.col("position"), F.lit(True))
    last = F.filter("pieces", lambda piece: piece["seq"] >= F.coalesce("since", "position"))
    return (messages.withColumn("standing", standing).where("standing")
            .select("conv_id", "position", "message_id", "role",
                    F.array_join(F.transform(last, lambda piece: piece["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss, which has an entry for
    each turn: of the text after the turn's start mark, skip so many code points and
    train on so many. Turns that are not trained on have `take` 0."""
    role, text = _escape_role(F.col("role")), escape(F.col("text"))
    take = F.when(F.col("role") == TRAINED_ROLE, F.length("body")).otherwise(0)
    turn = F.struct("position", "message_id",
                    F.concat(F.lit(TURN_START), "head", F.lit("\n"), "body", F.lit(TURN_END)).alias("turn"),
                    F.struct((F.length("head") + 1).alias("skip"), take.alias("take")).alias("loss"))
    turns = messages.withColumns({"head": role, "body": text}).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.array_join("turns.turn", "").alias("formatted"), F.col("turns.loss").alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    marked = F.split(formatted, r"<\|im_start\|>")
    bodies = F.slice(marked, 2, F.size(marked))

    def turn(body: Column) -> Column:
        head = F.substring_index(body, "\n", 1)
        start = F.length(head) + 2
        text = F.substring(body, start, F.length(body) - start + 1 - len(TURN_END))
        return F.struct(_unescape_role(head).alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, one for each trained turn."""
    marked = F.split(formatted, r"<\|im_start\|>")
    texts = F.zip_with(F.slice(marked, 2, F.size(marked)), loss,
                       lambda body, part: unescape(F.substring(body, part["skip"] + 1, part["take"])))
    return F.filter(texts, lambda text: text != "")


def format_report(events: DataFrame) -> DataFrame:
    """Fold and format a chat log, and digest what can be read back from the output."""
    read = render(fold_events(events)).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("trained"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
