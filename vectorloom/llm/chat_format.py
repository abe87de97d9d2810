"""Write conversations as training text, with marks around turns and a loss flag for each piece.

A template lists the roles, whom each may follow, and whose words a model should learn. The
order of turns is checked by a state machine whose state is the role that spoke last.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""
_OTHER = "\n"  # stands for every role that the template doesn't list
_CONTROL = "<|"
# Turn numbers that one task checks together.
_BLOCK_TURNS = 4096


@dataclass(frozen=True)
class Role:
    """``after``: the roles that may speak before this one, ``START`` for none; ``learn``: its words count as loss."""

    after: tuple[str, ...]
    learn: bool = False


@dataclass(frozen=True)
class Template:
    """Each turn is ``opening``, the role, a line end, the text and ``closing``; both marks start with ``<|``."""

    roles: Mapping[str, Role]
    last: tuple[str, ...]
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"

    def __post_init__(self):
        if not (self.opening.startswith(_CONTROL) and self.closing.startswith(_CONTROL)):
            raise ValueError(f"marks must start with {_CONTROL}")


CHAT = Template({"system": Role(after=(START,)), "user": Role(after=(START, "system", "assistant")),
                 "assistant": Role(after=("user",), learn=True)}, last=("assistant",))


def escaped(text: Column) -> Column:
    r"""``text`` without any ``<|``: a backslash goes in between, one more if some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def pieces(role: str, text: str, template: Template = CHAT) -> Column:
    """One turn as (text, loss) pieces: its head, its words and its end."""
    learned = _role(role).isin([name for name, r in template.roles.items() if r.learn])
    # Role names are written like parts of an address, which leaves no line end or mark in them.
    head = F.concat(F.lit(template.opening), F.url_encode(_role(role)), F.lit("\n"))
    words = escaped(F.coalesce(F.col(text), F.lit("")))
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    return F.array(piece(head, F.lit(False)), piece(words, learned), piece(F.lit(template.closing), F.lit(False)))


def turn_order(turns: DataFrame, template: Template = CHAT, conv_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role") -> DataFrame:
    """(conversation, misplaced, complete) for every conversation.

    ``misplaced`` counts the turns whose role may not follow the one before; ``complete`` tells
    whether the last role may end a conversation. Reads no texts. A conversation is checked in
    blocks of turn numbers, and each block passes its last role on to the next, so one of any
    length is shared out among tasks.
    """
    known = F.when(F.col(role_col).isin(list(template.roles)), F.col(role_col)).otherwise(_OTHER)
    steps = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"), known.alias("role")) \
        .groupBy("conversation", "turn", "role").agg(F.count("*").alias("n")) \
        .withColumn("block", F.floor(F.col("turn") / _BLOCK_TURNS))
    allowed = F.array(*[F.array(F.lit(before), F.lit(role)) for role, r in template.roles.items() for before in r.after])
    may_follow = lambda before, role: F.array_contains(allowed, F.array(before, role))
    order = F.struct("turn", "role")
    block = Window.partitionBy("conversation", "block")
    before = F.lag("role").over(block.orderBy("turn", "role"))
    # The first turn of a block has nobody before it here; its own role says who would have to be there.
    wrong = F.when(before.isNotNull() & ~may_follow(before, F.col("role")), 1).otherwise(0) \
        + F.when(~may_follow(F.col("role"), F.col("role")), F.col("n") - 1).otherwise(0)
    blocks = steps.withColumn("wrong", wrong).groupBy("conversation", "block") \
        .agg(F.sum("wrong").alias("wrong"), F.min_by("role", order).alias("first"), F.max_by("role", order).alias("last"))
    earlier = F.coalesce(F.lag("last").over(Window.partitionBy("conversation").orderBy("block")), F.lit(START))
    joined = blocks.withColumn("wrong", F.col("wrong") + F.when(may_follow(earlier, F.col("first")), 0).otherwise(1))
    return joined.groupBy("conversation").agg(F.sum("wrong").alias("misplaced"), F.max_by("last", F.struct("block")).alias("last")) \
        .select("conversation", "misplaced", F.col("last").isin(list(template.last)).alias("complete"))


def format_chats(turns: DataFrame, template: Template = CHAT, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every conversation as ``pieces`` (text, loss) in order, with the findings of :func:`turn_order`.

    The pieces' texts joined are the training text. Turns go by number, then role, then text;
    nulls come first. A null text is empty, a null role an empty one; unlisted roles are
    written like others, never learned, and always misplaced. Repeated rows are turns of their
    own. All turns without a conversation id form one conversation. No row is dropped.
    """
    said = turns.select(F.col(conv_col).alias("conversation"),
                        F.struct(F.col(turn_col).alias("turn"), _role(role_col).alias("role"),
                                 pieces(role_col, text_col, template).alias("pieces")).alias("part"))
    # The findings are one more row of each conversation, so that texts move once and into no join.
    findings = turn_order(turns, template, conv_col, turn_col, role_col)
    return said.unionByName(findings, allowMissingColumns=True).groupBy("conversation") \
        .agg(F.array_sort(F.collect_list("part")).alias("parts"), F.max("misplaced").alias("misplaced"), F.max("complete").alias("complete")) \
        .select("conversation", F.flatten("parts.pieces").alias("pieces"), "misplaced", "complete")


def training_text(pieces_col: str = "pieces") -> Column:
    return F.array_join(F.col(pieces_col)["text"], "")


def learned_text(pieces_col: str = "pieces") -> Column:
    """What the loss covers, as it was said."""
    return F.array_join(F.transform(F.filter(pieces_col, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def read_turns(text: str | Column, template: Template = CHAT) -> Column:
    """The (role, text) turns that a training text was written from."""
    turns = F.split(text, re.escape(template.closing))
    turns = F.slice(turns, 1, F.size(turns) - 1)  # nothing stands behind the last mark

    def read(turn: Column) -> Column:
        line_end = F.instr(turn, "\n")
        role = F.substr(turn, F.lit(len(template.opening) + 1), line_end - len(template.opening) - 1)
        return F.struct(F.url_decode(role).alias("role"), unescaped(F.substr(turn, line_end + 1)).alias("text"))

    return F.transform(turns, read)
