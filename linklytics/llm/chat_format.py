"""Training examples from multi-party dialogues by rotating the perspective.

Every participant of a dialogue is the assistant once: the dialogue is rendered
with that speaker's turns as assistant turns, which are trained on, and with
everybody else as named users, whose turns are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linklytics.operators.frames import number_within

NEUTRAL_ROLES = ("system", "tool")
UNNAMED = "unnamed"
OWN = "assistant"
START, END = "<|im_start|>", "<|im_end|>\n"


def _plain(said: str) -> Column:
    """Text in which nothing can pass for the start or end of a turn: such marks lose their bars."""
    return F.regexp_replace(F.coalesce(F.col(said), F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")


def rotate_perspectives(turns: DataFrame, max_turns: int | None = None, carried_turns: int = 8) -> DataFrame:
    """One example for each dialogue and participant, which holds the whole dialogue.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``n_trained``,
    ``text`` (the rendered dialogue) and ``trained_spans``: the start and end,
    in characters, of each stretch of ``text`` that counts for the loss, which
    is the content and end mark of the speaker's own turns.

    Turns are ordered by ``turn``, missing numbers last, ties by speaker and
    text; turns that are equal in every column stay. System and tool turns are
    rendered as such and are nobody's perspective; a dialogue without any other
    speaker gives no example. A missing speaker is called "unnamed", and a
    missing text is an empty turn. Marks of turns inside a name or text lose their
    bars (``<im_end>``), and line breaks in a name become spaces. Turns without a conv_id belong to no
    dialogue and give nothing.

    For models that can't read a whole dialogue, ``max_turns`` makes a longer one
    continue in further parts, each rendered for those who speak in it. Later parts
    repeat the dialogue's first turn, if it is a system turn, and the last
    ``carried_turns`` before them, all masked and not in ``n_turns``. Without
    ``max_turns``, every ``part`` is 0.
    """
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.trim(F.regexp_replace(_plain("role"), r"[\r\n]+", " ")).alias("role"), _plain("text").alias("content")) \
        .withColumn("role", F.when(F.col("role") == "", UNNAMED).otherwise(F.col("role")))
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.xxhash64("content"), F.col("content")]
    placed = number_within(told, ["conv_id"], order, "place")
    if max_turns is None:
        parts = _collected(placed.withColumn("part", F.lit(0)).withColumn("shown_in", F.lit(0)))
    else:
        parts = _in_parts(placed, max_turns, carried_turns)
    speakers = F.array_distinct(F.transform(F.filter("turns", lambda t: ~t["repeated"] & ~t["role"].isin(*NEUTRAL_ROLES)), lambda t: t["role"]))
    seen = parts.withColumn("speaker", F.explode(speakers))

    def rendered(t):
        who = F.when(t["role"] == F.col("speaker"), OWN).otherwise(_shown_role(t["role"]))
        return F.concat(F.lit(START), who, F.lit("\n"), t["content"], F.lit(END))

    # Ends are those of a text in which the speaker is a named user; each own turn so far makes it shorter.
    shorter = F.length(_shown_role(F.col("speaker"))) - len(OWN)
    own = F.transform(F.filter("turns", lambda t: t["role"] == F.col("speaker")), lambda t, i: F.struct(
        t["repeated"].alias("repeated"), F.length(t["content"]).alias("size"), (t["end"] - (i + 1) * shorter).cast("int").alias("end")))
    spans = F.transform(F.filter(own, lambda t: ~t["repeated"]), lambda t: F.struct(
        (t["end"] - t["size"] - len(END)).alias("start"), (t["end"] - 1).alias("end")))
    return seen.select(
        "conv_id", "part", "speaker", F.size(F.filter("turns", lambda t: ~t["repeated"])).alias("n_turns"),
        F.size(F.filter("turns", lambda t: ~t["repeated"] & (t["role"] == F.col("speaker")))).alias("n_trained"),
        F.array_join(F.transform("turns", rendered), "").alias("text"), spans.alias("trained_spans"))


def _shown_role(role: Column) -> Column:
    """How a turn of somebody else is headed."""
    return F.when(role.isin(*NEUTRAL_ROLES), role).otherwise(F.concat(F.lit("user name="), role))


def _size() -> Column:
    """Characters of a rendered turn of somebody else."""
    return F.length(_shown_role(F.col("role"))) + F.length("content") + len(START + "\n" + END)


def _collected(dealt: DataFrame) -> DataFrame:
    """The turns shown in each part, in order, with the end of each in the rendered text."""
    until = Window.partitionBy("conv_id", "shown_in").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    said = F.struct("place", "role", "content", "end", (F.col("part") < F.col("shown_in")).alias("repeated"))
    return dealt.withColumn("end", F.sum(_size()).over(until)) \
        .groupBy("conv_id", F.col("shown_in").alias("part")).agg(F.array_sort(F.collect_list(said)).alias("turns"))


def _in_parts(placed: DataFrame, max_turns: int, carried_turns: int) -> DataFrame:
    """As ``_collected``, in parts of ``max_turns`` after what they repeat."""
    numbered = placed.withColumn("part", F.floor((F.col("place") - 1) / max_turns).cast("int"))
    # The last turns of a part are part of the next one too.
    is_last = F.pmod(F.col("place") - 1, F.lit(max_turns)) >= max_turns - min(carried_turns, max_turns)
    parts = _collected(numbered.withColumn("shown_in", F.explode(F.when(is_last, F.array("part", F.col("part") + 1)).otherwise(F.array("part")))))
    opening = placed.where("place = 1 and role = 'system'").select("conv_id", F.struct(
        "place", "role", "content", _size().cast("bigint").alias("end"), F.lit(True).alias("repeated")).alias("opening"))
    moved = F.transform("turns", lambda t: t.withField("end", t["end"] + F.col("opening.end")))
    later = parts.where("part > 0").join(opening, "conv_id", "left").select("conv_id", "part", F.when(
        F.col("opening").isNotNull() & (F.col("turns")[0]["place"] > 1), F.concat(F.array("opening"), moved)).otherwise(F.col("turns")).alias("turns"))
    return parts.where("part = 0").unionByName(later)
