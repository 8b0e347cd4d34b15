"""Format conversations as training samples that fit a token budget.

A conversation is cut between turns, where the running total of its turns' tokens
would pass the budget. Every sample after the first repeats the system turn and
a few turns before its own, so that the model sees what it answers to. Only
answers that no earlier sample had are targets of the loss.

Turns are written as `<|im_start|>role`, a line end, the text and `<|im_end|>`. A
`<|` inside a text gets a backslash between its characters, and one that has
backslashes there already gets one more, so that no text can end its turn and
every text can be read back. Role names are written as in a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ANSWERS = "assistant"
#: Turns of a conversation that are formatted together, and how many before them they can repeat.
TURNS_TOGETHER, TURNS_REPEATED = 64, 8
#: Tokens that the marks and the role of a turn take.
TURN_MARKS = 6


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def estimated_tokens() -> Column:
    """A token for every four bytes of the text, and those that mark its turn."""
    return F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4) + TURN_MARKS


def _together(conversations: DataFrame, tokens: Column) -> DataFrame:
    """Turns by conversation and block of turn numbers, with those of earlier blocks that samples may repeat."""
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        tokens.cast("long").alias("tokens"),
    )
    rows = conversations.select("conv_id", F.floor(F.col("turn") / TURNS_TOGETHER).alias("block"), turn.alias("said"))
    reach = F.floor((F.col("said.turn") + TURNS_REPEATED) / TURNS_TOGETHER)
    also = F.explode(F.when(reach > F.col("block"), F.array("block", reach)).otherwise(F.array("block")))
    near = rows.select("conv_id", also.alias("at"), "said", "block")
    # The system turn goes to every later block that it doesn't reach as a neighbour.
    system = rows.filter("said.role = 'system'").groupBy("conv_id").agg(F.min("said").alias("said"))
    system = system.withColumn("block", F.floor(F.col("said.turn") / TURNS_TOGETHER))
    later = rows.filter("block IS NOT NULL").select("conv_id", F.col("block").alias("at")).distinct()
    beyond = reach.isNull() | (F.col("at") > reach)
    repeated = later.join(system, "conv_id").filter(beyond).select("conv_id", "at", "said", "block")
    own = F.col("at").eqNullSafe(F.col("block"))
    held = near.unionByName(repeated).groupBy("conv_id", "at").agg(
        F.sort_array(F.collect_list("said")).alias("said"), F.count_if(~own).alias("earlier")
    )
    return held.filter(F.size("said") > F.col("earlier"))


def format_conversations(
    conversations: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None
) -> DataFrame:
    """Samples of at most `budget` tokens that cover every turn of every conversation once.

    `conversations` has conv_id, turn, role and text; other columns are ignored.
    `tokens` gives the tokens of a turn from these columns, by default an
    estimate. Returns conv_id, block and sample (samples of a conversation follow one
    another by these two), repeated (how many of its first turns earlier samples
    have), tokens, and parts: an array of (text, target), which joined give the
    sample; only answers that are new have target true.

    After the first sample of a block of turn numbers, new turns leave `history`
    tokens for repeated ones, up to eight. The system turn is the first one with
    that role; it is repeated unless it takes over half the budget. A turn
    that doesn't fit stays whole, in a longer sample of its own. Turns are ordered by
    turn, role and text, a null turn first. A null text or role is empty. Repeated
    rows are turns of their own. Rows without a conv_id form one conversation, whose
    later blocks don't repeat the system turn.
    """
    held = _together(conversations, estimated_tokens() if tokens is None else tokens)
    count = F.size("said")
    size = lambda first, end: F.get("ends", end) - F.get("ends", first)
    # ends[k] is the number of tokens in the first k turns.
    ends = F.aggregate(
        "said",
        F.array(F.lit(0).cast("long")),
        lambda sums, turn: F.concat(sums, F.array(F.element_at(sums, -1) + turn["tokens"])),
    )
    system = F.array_position(F.transform("said", lambda turn: turn["role"]), "system").cast("int") - 1
    rows = held.select("conv_id", F.col("at").alias("block"), "said", "earlier", ends.alias("ends"), system.alias("system"))
    kept = F.when(F.col("system") >= 0, size(F.col("system"), F.col("system") + 1))
    rows = rows.withColumn("system_tokens", F.when(kept <= budget // 2, kept).otherwise(0))
    rows = rows.withColumn("system", F.when(F.col("system_tokens") > 0, F.col("system")).otherwise(-1))

    def carried(first: Column) -> Column:
        """Tokens of the system turn where a sample from `first` on has to repeat it."""
        return F.when((F.col("system") >= 0) & (F.col("system") < first), F.col("system_tokens")).otherwise(0)

    def room(first: Column) -> Column:
        return budget - carried(first) - F.when(first > 0, history).otherwise(0)

    # A sample begins where the tokens since the last beginning pass the room.
    begins = F.aggregate(
        F.sequence(F.col("earlier"), count.cast("long") - 1),
        F.array(F.col("earlier").cast("int")),
        lambda found, k: F.when(
            size(F.element_at(found, -1), k.cast("int") + 1) > room(F.element_at(found, -1)),
            F.array_distinct(F.concat(found, F.array(k.cast("int")))),
        ).otherwise(found),
    )
    rows = rows.withColumn("begins", begins)

    def sample(first: Column, number: Column) -> Column:
        end = F.coalesce(F.get("begins", number + 1), count)
        left = F.least(F.lit(history), budget - carried(first) - size(first, end))
        before = F.sequence(F.greatest(first - TURNS_REPEATED, F.lit(0)), first)
        start = F.array_min(F.filter(before, lambda k: (k == first) | (size(k, first) <= left)))
        again = (F.col("system") >= 0) & (F.col("system") < start)
        turns = F.concat(
            F.when(again, F.slice("said", F.col("system") + 1, 1)).otherwise(F.slice("said", 1, 0)),
            F.slice("said", start + 1, end - start),
        )
        repeated = first - start + again.cast("int")
        parts = F.flatten(
            F.transform(
                turns,
                lambda turn, k: F.array(
                    _part(F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)),
                    _part(escaped(turn["text"]), (turn["role"] == ANSWERS) & (k >= repeated)),
                    _part(F.lit(END), F.lit(False)),
                ),
            )
        )
        total = size(start, end) + F.when(again, F.col("system_tokens")).otherwise(0)
        return F.struct(number.alias("sample"), repeated.alias("repeated"), total.alias("tokens"), parts.alias("parts"))

    return rows.select("conv_id", "block", F.inline(F.transform("begins", sample)))


def _part(text: Column, target: Column) -> Column:
    return F.struct(text.alias("text"), target.alias("target"))


def read_turns(parts: Column, repeated: Column) -> Column:
    """The turns (role, text) that are new in a sample, read back from its text."""
    written = F.split(F.array_join(F.transform(parts, lambda p: p["text"]), ""), r"<\|im_start\|>")
    new = F.slice(written, repeated + 2, F.size(written))
    return F.transform(
        new,
        lambda turn: F.struct(
            F.url_decode(F.substring_index(turn, "\n", 1)).alias("role"),
            unescaped(F.regexp_extract(turn, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def conversation_digests(samples: DataFrame) -> DataFrame:
    """What the samples of each conversation hold, read back from them, to compare with the source.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each
    followed by a line end), loss_chars and loss_sha256 (the targets of the loss,
    one after another) and formatted_chars.
    """
    turns = read_turns(F.col("parts"), F.col("repeated"))
    targets = F.transform(F.filter("parts", lambda p: p["target"]), lambda p: unescaped(p["text"]))
    read = samples.select(
        "conv_id",
        F.struct(
            "block",
            "sample",
            F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join(targets, "").alias("targets"),
        ).alias("read"),
        F.size(turns).alias("n_turns"),
        F.length(F.array_join(F.transform("parts", lambda p: p["text"]), "")).alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(F.collect_list("read")).alias("read"),
        F.sum("chars").alias("formatted_chars"),
    )
    loss = F.array_join("read.targets", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
