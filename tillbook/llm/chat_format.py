"""Conversations as token sequences with a loss mask.

Every segment is encoded by itself and reserved ids are put between the segments, so no
text can run into a mark.  A turn is written ``<s>role[INST]text[/INST]</s>``.  The four
control strings are escaped where a text holds them, by a backslash after their first
character, which reading takes out again.  The mask is a running sum over the
borders of the assistant's texts.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunk_encoding import SPLIT_PATTERN, load_encoding

BEGIN, BODY, BODY_END, END = MARKS = ("<s>", "[INST]", "[/INST]", "</s>")
CONTROL = r"(s>|/s>|INST\]|/INST\])"
ROLE_WITH_LOSS = "assistant"


def escape(text: str) -> str:
    return re.sub(r"([<\[])(\\*)" + CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2\3", text)


@cache
def chat_encoding(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-level vocabulary with the marks on the ids after its last one."""
    plain = load_encoding(folder)
    marks = {mark: plain.n_vocab + k for k, mark in enumerate(MARKS)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=plain._mergeable_ranks, special_tokens=marks)


def assemble(roles: list[str], segments: list[np.ndarray], folder: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of a conversation whose texts are encoded already."""
    encoding = chat_encoding(folder)
    marks = [np.array([encoding.encode_single_token(mark)], dtype=np.uint32) for mark in MARKS]
    parts, borders, at = [], [], 0
    for role, text in zip(roles, segments):
        name = encoding.encode_to_numpy(escape(role), disallowed_special=())
        parts += [marks[0], name, marks[1], text, marks[2], marks[3]]
        begin = at + len(name) + 2
        if role == ROLE_WITH_LOSS:
            borders += [begin, begin + len(text)]
        at = begin + len(text) + 2
    steps = np.zeros(at + 1, dtype=np.int64)
    np.add.at(steps, borders[::2], 1)
    np.add.at(steps, borders[1::2], -1)
    return np.concatenate(parts).astype("<u4"), np.cumsum(steps)[:-1].astype(np.uint8)


def read_turns(ids: np.ndarray, mask: np.ndarray, folder: str | None = None) -> list[tuple[str, str, str]]:
    """(role, text, text under the mask) of each turn, unescaped."""
    encoding = chat_encoding(folder)
    begins, bodies, body_ends, _ = (np.flatnonzero(ids == encoding.encode_single_token(mark)) for mark in MARKS)
    read = lambda tokens: unescape(encoding.decode_bytes(tokens.tolist()).decode("utf-8", errors="replace"))
    turns = []
    for begin, body, end in zip(begins, bodies, body_ends):
        text = ids[body + 1:end]
        turns.append((read(ids[begin + 1:body]), read(text), read(text[mask[body + 1:end] == 1])))
    return turns


def render(ids: np.ndarray, folder: str | None = None) -> str:
    """The whole sequence as text, marks included."""
    return chat_encoding(folder).decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


def format_conversations(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """(conv_id, ids, mask): one token sequence for each conversation of (conv_id, turn, role, text).

    ``ids`` holds little-endian unsigned 32-bit integers and ``mask`` a byte for each, 1
    where the loss counts.  Null texts and roles are empty.  Turns go by number, those without
    one first, and equal numbers by role and tokens; repeated rows are turns of their own.
    Rows without a conversation id are left out, and other columns are ignored.

    Texts are encoded row by row before the shuffle; a task then joins one conversation,
    which is one training example, at a time.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = chat_encoding(folder)
        return pa.array([encoding.encode_to_numpy(escape(x.as_py() or ""), disallowed_special=()).astype("<u4").tobytes() for x in texts], pa.binary())

    @F.arrow_udf("ids binary, mask binary")
    def join(conversations: pa.Array) -> pa.Array:
        done = []
        for rows in conversations.to_pylist():
            ids, mask = assemble([row["role"] for row in rows], [np.frombuffer(row["ids"], dtype="<u4") for row in rows], folder)
            done.append({"ids": ids.tobytes(), "mask": mask.tobytes()})
        return pa.array(done, pa.struct([("ids", pa.binary()), ("mask", pa.binary())]))

    encoded = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), encode(F.col("text")).alias("ids"))
    whole = encoded.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "ids"))).alias("rows"))
    return whole.select("conv_id", join(F.col("rows")).alias("made")).select("conv_id", "made.ids", "made.mask")


def read_back(formatted: DataFrame, folder: str | None = None) -> DataFrame:
    """``formatted`` as text again: (conv_id, turns, loss_text, formatted_text)."""
    @F.arrow_udf("turns array<struct<role:string,text:string>>, loss_text string, formatted_text string")
    def read(ids: pa.Array, masks: pa.Array) -> pa.Array:
        done = []
        for one, mask in zip(ids, masks):
            tokens = np.frombuffer(one.as_buffer(), dtype="<u4")
            turns = read_turns(tokens, np.frombuffer(mask.as_buffer(), dtype=np.uint8), folder)
            done.append({"turns": [{"role": role, "text": text} for role, text, _ in turns], "loss_text": "".join(t[2] for t in turns), "formatted_text": render(tokens, folder)})
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array(done, pa.struct([("turns", turn), ("loss_text", pa.string()), ("formatted_text", pa.string())]))

    columns: Column = read(F.col("ids"), F.col("mask"))
    return formatted.select("conv_id", columns.alias("read")).select("conv_id", "read.*")
