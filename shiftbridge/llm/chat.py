"""Conversations for training, formatted from reply trees.

Messages that answer each other form trees. Self-joins over doubling jumps
(parent, grandparent, fourth ancestor and so on) list every path from a leaf
to its root in as many rounds as the logarithm of the longest path. Branches
are ranked by the mean score of their messages, and each chosen path becomes
one conversation in a marked-up text, with the spans a model is trained on.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbridge.llm.work import stored

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
FORMATTED = "struct<formatted: string, loss_spans: array<struct<start: bigint, length: bigint>>>"
READ_BACK = "struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string>"


def escape(text: str | None) -> str:
    """``text`` without any control string; NULL counts as empty."""
    return (text or "").replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def format_turns(turns: list[dict], trained_role: str) -> dict:
    """One conversation's text and the spans (in characters) of the texts of
    ``trained_role``."""
    out, spans, at = [], [], 0
    for turn in turns:
        head = f"{START}{escape(turn['role']).replace(chr(10), chr(92) + 'n')}\n"
        text = escape(turn["text"])
        if turn["role"] == trained_role:
            spans.append({"start": at + len(head), "length": len(text)})
        out += [head, text, END, "\n"]
        at += len(head) + len(text) + len(END) + 1
    return {"formatted": "".join(out), "loss_spans": spans}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def messages_from_turns(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees in
    which each turn answers the one before. Turns with an equal number are
    ordered by role and text; a NULL turn comes first."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "role", "text", place.alias("place"))
    return rows.select(
        F.col("conv_id").alias("tree_id"), F.struct("conv_id", "place").alias("message_id"),
        F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: leaf_id, message_id and steps above the leaf.

    A reply whose parent is absent, or doesn't sort before it (which rules
    out loops), starts a tree of its own.
    """
    ids = messages.select("message_id", "parent_id")
    known = ids.select(F.col("message_id").alias("known_id"))
    links = ids.where(F.col("parent_id") < F.col("message_id"))
    jumps = stored(
        links.join(known, links.parent_id == known.known_id).select("message_id", F.col("parent_id").alias("ancestor_id")), "reply_links"
    )
    answered = jumps.select(F.col("ancestor_id").alias("message_id")).distinct()
    leaves = ids.join(answered, "message_id", "left_anti")
    paths = stored(leaves.select(F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("steps")), "reply_leaves")
    length = 1
    while not jumps.isEmpty():
        higher = paths.join(jumps, "message_id").select("leaf_id", F.col("ancestor_id").alias("message_id"), (F.col("steps") + length).alias("steps"))
        paths = stored(paths.unionByName(higher), "reply_paths")
        again = jumps.select(F.col("message_id").alias("ancestor_id"), F.col("ancestor_id").alias("next_id"))
        jumps = stored(jumps.join(again, "ancestor_id").select("message_id", F.col("next_id").alias("ancestor_id")), "reply_jumps")
        length *= 2
    return paths


def format_replies(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """The best ``branches`` paths of every tree, each formatted as one
    conversation: tree_id, branch (rank from 1), formatted, loss_spans.

    ``messages``: tree_id, message_id (unique), parent_id (NULL for a root),
    role, text, score. Branches rank by their mean score, ties by leaf. NULL
    roles and texts count as empty, a NULL score as 0. Other columns are
    left out. An empty table gives no rows.
    """
    turn = F.struct((-F.col("steps")).alias("place"), "role", "text")
    whole = (
        reply_paths(messages)
        .join(messages.select("tree_id", "message_id", "role", "text", "score"), "message_id")
        .groupBy("tree_id", "leaf_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.avg(F.coalesce("score", F.lit(0.0))).alias("mean_score"))
    )
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean_score"), "leaf_id"))
    chosen = whole.withColumn("branch", rank).where(F.col("branch") <= branches)

    @F.arrow_udf(FORMATTED)
    def formatted(turns: pa.Array) -> pa.Array:
        return pa.array(
            [format_turns(t, trained_role) for t in turns.to_pylist()],
            pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]),
        )

    return chosen.select("tree_id", "branch", formatted("turns").alias("chat")).select("tree_id", "branch", "chat.*")


def _digest(formatted: str, spans: list[dict]) -> dict:
    turns = read_turns(formatted)
    told = "".join(f"{role}\n{text}\n" for role, text in turns)
    trained = "".join(unescape(formatted[s["start"] : s["start"] + s["length"]]) for s in spans)
    return {
        "n_turns": len(turns), "turns_sha256": hashlib.sha256(told.encode()).hexdigest(),
        "loss_chars": len(trained), "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
    }


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation: its turns
    and the text under the loss mask, as counts and SHA-256 digests."""

    @F.arrow_udf(READ_BACK)
    def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_digest(f, s) for f, s in zip(formatted.to_pylist(), spans.to_pylist())]
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    digests = chats.select(F.col("tree_id").alias("conv_id"), read_back("formatted", "loss_spans").alias("d"), F.length("formatted").cast("long").alias("formatted_chars"))
    return digests.select("conv_id", "d.*", "formatted_chars")
