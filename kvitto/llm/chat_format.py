"""Chat formatting of records in mixed layouts.

Conversations arrive as prompt and response pairs, instructions, message lists
or single turns. The nested field paths of a record, hashed, are its schema's
fingerprint; it selects a declarative mapping that says where turns, roles and
texts lie. The canonical turns are then written in one template:

    <|im_start|>ROLE\\nTEXT<|im_end|>\\n

Control strings inside texts are escaped reversibly: every ``<|`` in a text gets
one more bar, so no text can open or close a turn. Each formatted turn is a row
of its own, so a conversation of any length streams through bounded memory.

Defined cases: null roles and texts are empty; records that are not JSON objects
or whose layout has no mapping give no turns (``unmapped_records`` lists them);
turns without a number come last, those with equal numbers by role and text; repeated rows are kept;
null conversation ids are an id of their own; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kvitto.llm.corpus import in_batches, with_texts_mapped

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"

# Each layout: its field paths, then the turns as (role, text), where a role or
# text is a path into the record, or a role is a fixed name after "=". A list
# layout names the list first and gives paths within its elements.
LAYOUTS = [
    (["role", "text"], None, [("role", "text")]),
    (["role", "content"], None, [("role", "content")]),
    (["prompt", "response"], None, [("=user", "prompt"), ("=assistant", "response")]),
    (["prompt", "completion"], None, [("=user", "prompt"), ("=assistant", "completion")]),
    (["question", "answer"], None, [("=user", "question"), ("=assistant", "answer")]),
    (["instruction", "output"], None, [("=user", "instruction"), ("=assistant", "output")]),
    (["instruction", "input", "output"], None, [("=user", "instruction"), ("=user", "input"), ("=assistant", "output")]),
    (["messages[].role", "messages[].content"], "messages", [("role", "content")]),
    (["conversations[].from", "conversations[].value"], "conversations", [("from", "value")]),
]
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all leaves; list elements share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


MAPPINGS = {fingerprint(paths): (items, turns) for paths, items, turns in LAYOUTS}


def record_turns(record: str | None) -> list[tuple[str, str]] | None:
    """Canonical (role, text) turns of a JSON record; None without a mapping."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    if not isinstance(value, dict) or (mapping := MAPPINGS.get(fingerprint(field_paths(value)))) is None:
        return None
    items, turns = mapping
    out = []
    for item in value[items] if items else [value]:
        for role, text in turns:
            name = role[1:] if role[0] == "=" else item.get(role)
            name, said = ("" if v is None else v if isinstance(v, str) else json.dumps(v) for v in (name, item.get(text)))
            out.append((ROLE_NAMES.get(name, name) if items == "conversations" else name, said))
    return out


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and the span [start, end) that training learns from."""
    head = f"{OPEN}{escape(role).replace(chr(10), '<|n|>')}\n"
    body = escape(text)
    return f"{head}{body}{CLOSE}", len(head), len(head) + len(body) * (role == LEARNED)


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, text) back from a formatted turn."""
    role, _, text = formatted[len(OPEN):-len(CLOSE)].partition("\n")
    return unescape(role.replace("<|n|>", "\n")), unescape(text)


def format_records(records: DataFrame) -> DataFrame:
    """``records`` has conv_id, turn (the record's place) and record (JSON text).
    Returns a row per canonical turn: conv_id, turn, part (its place in the
    record), formatted, and loss_start and loss_end within it."""
    def run(texts: list[str]) -> list[list]:
        names = ("part", "formatted", "loss_start", "loss_end")
        return [[[dict(zip(names, (i, *format_turn(*said)))) for i, said in enumerate(record_turns(t) or ())] for t in texts]]
    turns = with_texts_mapped(records.select("conv_id", "turn", F.col("record").alias("text")), run,
                              "turns array<struct<part:int,formatted:string,loss_start:int,loss_end:int>>", ("conv_id", "turn"))
    return turns.select("conv_id", "turn", F.inline("turns"))


def unmapped_records(records: DataFrame) -> DataFrame:
    """The records that no mapping fits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([record_turns(r) is None for r in batch.column("record").to_pylist()], pa.bool_()))
    return in_batches(records).mapInArrow(run, records.schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back, one row per conversation: conv_id, n_turns,
    turns_sha256 (role, newline, text, newline of every turn), loss_chars and
    loss_sha256 (the unescaped text under the loss mask), formatted_chars."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    result = StructType.fromDDL(f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        close = lambda: dict(zip(schema.names, (current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])))
        for batch in batches:
            done = []
            for conv, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if current != (conv,):
                    if current:
                        done.append(close())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                learned = unescape(formatted[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([close()], schema)

    ordered = (in_batches(turns).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "part", "formatted"))
    return ordered.mapInArrow(run, result)
