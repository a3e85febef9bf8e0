"""Format conversations as training samples that fit a token budget.

Turns become text between ``<|im_start|>`` and ``<|im_end|>``.  Control strings inside
texts are escaped by a backslash between ``<`` and ``|`` (one more where there are some),
so they can't end a turn and are restored exactly.

A long conversation is cut into windows at turn borders.  Running sums of the turns'
tokens say where the next turn no longer fits.  Each later window starts with the
system turn and, as far as they fit, the last turns before it as history.  The loss
covers assistant texts, each once: turns that a window repeats are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def most_tokens(role: Column, text: Column) -> Column:
    """An upper bound of a turn's tokens: the UTF-8 bytes of its escaped role and text, two marks and two line ends.

    A byte-level tokenizer never makes more tokens than bytes.
    """
    def size(c: Column) -> Column:
        return F.octet_length(c) + F.length(c) - F.length(F.replace(c, F.lit("<"), F.lit("")))

    return size(F.replace(role, F.lit("\n"), F.lit(BREAK))) + size(text) + 4


def format_conversations(
    turns: DataFrame, budget: int = 8192, history_turns: int = 2, history_tokens: int = 2048,
    tokens: Column | None = None,
) -> DataFrame:
    """Samples (conv_id, window, n_repeated, text, loss) from turns (conv_id, turn, role, text).

    ``loss`` lists (start, end) character positions in ``text``; ``n_repeated`` is the number
    of leading turns that an earlier window had.  ``tokens`` counts the
    tokens of a turn's text, to which 5 are added for its frame; by default each turn counts
    as its greatest possible number of tokens, so no window exceeds the budget.

    Turns are taken by ``turn``, then role and text; null turns come first.  A null role or
    text is empty; rows with a null conv_id are one conversation; repeated rows are turns of
    their own.  A turn larger than the budget stands whole in a window with the system turn.
    An empty table gives no samples.
    """
    cost = most_tokens(F.col("role"), F.col("text")) if tokens is None else tokens + 5
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("cost", cost.cast("long"))
        .withColumn("i", F.row_number().over(order))
        .withColumn("through", F.sum("cost").over(order.rowsBetween(W.unboundedPreceding, 0)))
    )
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("i", "role", "text", "through"))).alias("turns"))
    first = F.col("turns")[0]
    system = first.role == "system"
    talks = talks.withColumns({
        "lead": system.cast("int"),
        "lead_cost": F.when(system, first.through).otherwise(F.lit(0).cast("long")),
    })
    talks = talks.withColumn("windows", _windows(budget, history_turns, history_tokens))
    return (
        talks.select("conv_id", F.explode(F.transform("windows", _sample)).alias("s"))
        .select("conv_id", "s.*")
    )


def _windows(budget: int, history_turns: int, history_tokens: int) -> Column:
    """Windows as (from, start): first repeated turn and first new one, counted from 1."""
    through = "coalesce(get(turns, {} - 1).through, 0L)".format  # tokens up to and with a turn
    # The longest history that is short enough and leaves room for turn t.
    history = f"""element_at(filter(
        sequence(greatest(lead + 1, t.i - {history_turns}), t.i),
        j -> j = t.i or ({through('(t.i - 1)')} - {through('(j - 1)')} <= {history_tokens}
             and t.through - {through('(j - 1)')} + lead_cost <= {budget})), 1)"""
    return F.expr(f"""aggregate(turns,
        named_struct('list', cast(array() as array<struct<from:int,start:int>>), 'base', 0L),
        (s, t) -> case
            when size(s.list) = 0 then
                named_struct('list', array(named_struct('from', 1, 'start', 1)), 'base', 0L)
            when t.through - s.base <= {budget} or (size(s.list) = 1 and t.i = lead + 1) then s
            else transform(array({history}), j -> named_struct(
                'list', concat(s.list, array(named_struct('from', j, 'start', t.i))),
                'base', {through('(j - 1)')} - lead_cost))[0] end,
        s -> transform(s.list, (w, k) -> named_struct('from', w.from, 'start', w.start,
            'end', coalesce(get(s.list, k + 1).start - 1, size(turns)))))""")


def _sample(window: Column, k: Column) -> Column:
    """One sample: its text, and the places of new assistant texts by a running length."""
    turns, lead = F.col("turns"), F.when(k > 0, F.col("lead")).otherwise(0)
    own = F.slice(turns, window["from"], window["end"] - window["from"] + 1)
    body = F.transform(F.concat(F.slice(turns, F.lit(1), lead), own), lambda t: F.struct(
        F.concat(F.lit(START), F.replace(escaped(t.role), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
        escaped(t.text).alias("text"),
        ((t.role == "assistant") & (t.i >= window["start"])).alias("learn")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(s: Column, t: Column) -> Column:
        start = s["at"] + F.length(t["head"])
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(t["learn"], F.concat(s["spans"], span)).otherwise(s["spans"]).alias("spans"))

    return F.struct(
        k.alias("window"), (lead + window["start"] - window["from"]).alias("n_repeated"),
        F.concat_ws("", F.transform(body, lambda t: F.concat(t["head"], t["text"], F.lit(END)))).alias("text"),
        F.aggregate(body, empty, place, lambda s: s["spans"]).alias("loss"))


def read_conversations(samples: DataFrame) -> DataFrame:
    """(conv_id, turns, learned, formatted_chars) parsed from the samples of each conversation.

    ``turns`` lists (role, text) of all turns, ``learned`` the texts under the loss.
    """
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(unescaped(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"),
                        unescaped(text).alias("text"))

    parts = F.split("text", r"<\|im_start\|>", -1)
    fresh = F.slice(parts, F.col("n_repeated") + 2, F.size(parts))
    learned = F.transform("loss", lambda s: unescaped(
        F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return (
        samples.select("conv_id", F.length("text").alias("chars"), F.struct(
            "window", F.transform(fresh, turn).alias("turns"), learned.alias("learned")).alias("s"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("s")).alias("s"), F.sum("chars").alias("formatted_chars"))
        .select("conv_id", F.flatten("s.turns").alias("turns"), F.flatten("s.learned").alias("learned"),
                "formatted_chars")
    )
