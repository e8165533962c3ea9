"""Chat conversations as training text, token ids and a loss mask.

A turn is written ``<|turn|>role<|text|>text<|end|>``. The three marks are
tokens of their own, so token borders never cross them. A control string inside
a role or text gets a backslash after its first character (``<\\|end|>``), which
reading back removes again.

Tokens carry character offsets. The assistant's text spans and the token spans
are both sorted, so binary search finds the tokens under the loss mask.

Turns stream through each task in order and are cut into parts at turn borders,
so a conversation of any length never has to fit into memory. As marks separate
tokens, encoding part by part gives the same tokens as encoding the whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import arrow_schema, record_batch

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: marks of this template and of other common ones, which texts must not imitate
ESCAPE = re.compile(r"([<\[])(?=\\*(?:\||/?s>|/?INST\]|/?SYS\]|<SYS>>))")
UNESCAPE = re.compile(r"([<\[])\\(?=\\*(?:\||/?s>|/?INST\]|/?SYS\]|<SYS>>))")
WRITTEN_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)

DDL = (
    "conv_id bigint, part int, formatted string, token_ids array<int>, loss_mask array<boolean>, "
    "loss_spans array<struct<start:int, end:int>>"
)
READ_DDL = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, n_loss_tokens bigint"
)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


def render(turns: list[tuple[str, str]], learned_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans of the learned role's texts."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(head + body + END)
        at += len(out[-1])
    return "".join(out), spans


def mask_tokens(
    offsets: list[tuple[int, int]], spans: list[tuple[int, int]]
) -> tuple[list[bool], list[tuple[int, int]]]:
    """The loss mask over tokens, and the characters that each span's tokens
    cover. Both inputs are sorted and do not overlap within themselves."""
    starts, ends = [s for s, _ in offsets], [e for _, e in offsets]
    mask, covered = [False] * len(offsets), []
    for start, end in spans:
        first, last = bisect_right(ends, start), bisect_left(starts, end)
        mask[first:last] = [True] * (last - first)
        covered.append((max(start, starts[first]), min(end, ends[last - 1])))
    return mask, covered


def load_tokenizer(path: str):
    """A tokenizer from a ``tokenizers`` JSON file with the template's marks as
    extra tokens after its own ids."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets keep white space
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in MARKS])
    return tokenizer


def in_order(turns: DataFrame) -> DataFrame:
    """Conversations side by side, each in one task with its turns in order;
    equal turn numbers follow role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(
    turns: DataFrame, tokenizer_path: str, learned_role: str = "assistant", part_chars: int = 1_000_000
) -> DataFrame:
    """One row per part of a conversation (nearly always one), in the order of
    ``conv_id`` and ``part``: the formatted text, its token ids, the loss mask
    over them and the characters under the mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A null
    role or text counts as empty, null turn numbers come first, and repeated rows
    are repeated turns. ``tokenizer_path`` must exist on every executor."""
    schema = arrow_schema(DDL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        current, part, held, size = None, -1, [], 0
        ready: list[tuple] = []

        def encoded() -> pa.RecordBatch:
            rendered = [render(turns, learned_role) for _, _, turns in ready]
            rows = []
            for (key, n, _), (text, spans), code in zip(
                ready, rendered, tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
            ):
                mask, covered = mask_tokens(code.offsets, spans)
                rows.append((key, n, text, code.ids, mask, [{"start": s, "end": e} for s, e in covered]))
            ready.clear()
            return record_batch(rows, schema)

        waiting = 0
        for batch in batches:
            for key, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and (key != current or size >= part_chars):
                    ready.append((current, part, held))
                    waiting += size
                    held, size = [], 0
                    if waiting >= part_chars:
                        yield encoded()
                        waiting = 0
                if not held:
                    part = part + 1 if part >= 0 and key == current else 0
                    current = key
                held.append((role or "", text or ""))
                size += len(role or "") + len(text or "")
        if held:
            ready.append((current, part, held))
        yield encoded()

    return in_order(turns.select("conv_id", "turn", "role", "text")).select("conv_id", "role", "text").mapInArrow(run, DDL)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from the output of
    :func:`format_conversations` alone: how many turns it holds and a digest of
    them, and the length and digest of the text under the loss mask."""
    import hashlib

    schema = arrow_schema(READ_DDL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        state = None
        for batch in batches:
            for i in range(batch.num_rows):
                key, part, text, mask, spans = (batch.column(c)[i] for c in range(5))
                if part.as_py() == 0:
                    if state:
                        rows.append(closed(state))
                    state = [key.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
                text = text.as_py()
                for role, said in WRITTEN_TURN.findall(text):
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "surrogatepass"))
                for span in spans.as_py():
                    learned = unescape(text[span["start"]:span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(text)
                state[6] += len(mask)
                state[7] += sum(mask.as_py())
            yield record_batch(rows, schema)
            rows = []
        yield record_batch([closed(state)] if state else [], schema)

    def closed(state: list) -> tuple:
        return (*state[:2], state[2].hexdigest(), state[3], state[4].hexdigest(), *state[5:])

    return formatted.select("conv_id", "part", "formatted", "loss_mask", "loss_spans").mapInArrow(run, READ_DDL)
