"""Conversations as token ids for training, with a mask over what the model should learn to say.

Every turn is ``<|turn|>`` role ``<|says|>`` text ``<|end|>``.  The three marks are reserved ids beyond the
vocabulary; role and text are encoded apart from them, so no text can forge a mark.  Strings in a text that
chat templates use as controls are escaped all the same, since ids may be turned to text and read again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotide.llm.texts import text_slices

MARKS = ("<|turn|>", "<|says|>", "<|end|>")
#: Control strings of common templates, with any number of backslashes after their first character.
_CONTROL = r"(/?s>|/?INST\]|/?SYS>>|\|[A-Za-z_]+\|>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """``text`` with one more backslash inside every control string, so that none is left as it was."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    return model


def assemble(role: list[int], text: list[int], first_mark: int, learn: bool) -> tuple[list[int], list[bool]]:
    """(ids, mask) of one turn; the mask is the running sum of +1 where learning starts and -1 where it ends."""
    ids = [first_mark, *role, first_mark + 1, *text, first_mark + 2]
    steps = [0] * (len(ids) + 1)
    if learn:
        steps[len(role) + 2] += 1
        steps[len(ids) - 1] -= 1
    return ids, [depth > 0 for depth in accumulate(steps[:-1])]


def format_turns(turns: DataFrame, tokenizer: str | None = None, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, turn, ids, loss_mask) for every row of ``turns(conv_id, turn, role, text)``.

    The rows of a conversation, by turn, are its training example; they stay apart because a conversation may
    be of any length.  A null role or text counts as empty; repeated rows are repeated turns."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        first_mark = model.get_vocab_size()
        for batch in text_slices(batches):
            roles, texts = ([v or "" for v in batch.column(c).to_pylist()] for c in ("role", "text"))
            encoded = model.encode_batch([escape(v) for v in roles + texts], add_special_tokens=False)
            made = [assemble(r.ids, t.ids, first_mark, role == learned_role)
                    for r, t, role in zip(encoded, encoded[len(roles):], roles)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([m[0] for m in made], pa.list_(pa.int32())),
                 pa.array([m[1] for m in made], pa.list_(pa.bool_()))], ["conv_id", "turn", "ids", "loss_mask"])
    types = dict(turns.dtypes)
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {types['conv_id']}, turn {types['turn']}, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per conversation, read back from ``formatted`` ids and masks alone.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and ``loss_sha256`` the
    unescaped text under the mask; ``formatted_chars`` counts the formatted text with its marks and escapes.
    Turns with the same number, or none, are ordered by what they say.  They stream through their task in order, so a long conversation takes no more memory than a short one."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    conv_type = dict(formatted.dtypes)["conv_id"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        first_mark = model.get_vocab_size()
        current, said, learned, counts, done = None, None, None, [0, 0, 0], []

        def finished() -> tuple:
            return current[0], counts[0], said.hexdigest(), counts[1], learned.hexdigest(), counts[2]
        for batch in batches:
            conversations = batch.column("conv_id").to_pylist()
            for conv, ids, mask in zip(conversations, batch.column("ids"), batch.column("loss_mask")):
                if current != (conv,):
                    if current:
                        done.append(finished())
                    current, said, learned, counts = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                ids, mask = np.asarray(ids.values), mask.values.to_numpy(zero_copy_only=False)
                middle = int(np.flatnonzero(ids == first_mark + 1)[0])
                role, text, masked = model.decode_batch(
                    [ids[1:middle], ids[middle + 1:-1], ids[mask]], skip_special_tokens=False)
                heard = unescape(masked)
                said.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                learned.update(heard.encode())
                counts[0] += 1
                counts[1] += len(heard)
                counts[2] += len(role) + len(text) + sum(map(len, MARKS))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in finished()], names)
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "ids").mapInArrow(
        run, f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
