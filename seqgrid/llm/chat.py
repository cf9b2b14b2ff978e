r"""Chat transcripts rebuilt from event logs and formatted for training.

A log holds what happened to each message: it was posted, streamed in pieces,
edited or generated anew.  Logs are partitioned by conversation, sorted by
sequence number and folded into final messages as they stream past, so a task
holds one message at a time, however long its conversation is.

A turn reads ``### user: text </turn>`` on a line of its own.  Inside texts a
backslash goes before every ``###``, ``</turn>`` and backslash, so that turns
can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER, END = "### ", " </turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE = re.compile(r"### ((?:[^\\:]|\\.)*+): ", re.DOTALL)
BATCH_CHARS = 4 << 20


def escaped(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\|###|</turn>|:)", r"\1", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn; a text never holds the end of a turn unescaped."""
    at = 0
    while role := _ROLE.match(formatted, at):
        stop = formatted.index(END, role.end())
        yield unescaped(role[1]), unescaped(formatted[role.end():stop])
        at = stop + len(END)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _written(rows: Iterable[dict], schema: pa.Schema, weight: str | None = None) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + (len(row[weight]) if weight else 0)
        if size > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_events(events: DataFrame) -> DataFrame:
    """One row per final message: ``conv_id``, ``turn``, ``formatted``, and the loss mask within ``formatted`` as
    ``loss_start`` and ``loss_end`` in characters (equal where nothing is learnt).

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``event`` (message, delta,
    edit or regenerate), ``role`` and ``text``.  Events apply by turn and then
    sequence.  A message opens a new text, so repeated rows give repeated
    turns; a delta adds to the turn's last text; an edit or a regeneration
    replaces it.  NULL texts and roles are empty, NULL turns come first, and a
    NULL event is a message.  Equal turns and sequences follow role and text.
    Only assistant texts are learnt.
    """
    fields = [("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
              ("loss_start", pa.int64()), ("loss_end", pa.int64())]

    def render(conv: int, turn: int, role: str, parts: list[str]) -> dict:
        head, body = HEADER + escaped(role).replace(":", "\\:") + ": ", escaped("".join(parts))
        learnt = len(body) if role == "assistant" else 0
        return {"conv_id": conv, "turn": turn, "formatted": head + body + END,
                "loss_start": len(head), "loss_end": len(head) + learnt}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages() -> Iterator[dict]:
            key, role, parts = None, "", []
            for e in _rows(batches):
                at, text = (e["conv_id"], e["turn"]), e["text"] or ""
                if at != key or e["event"] in (None, "message"):
                    if key:
                        yield render(*key, role, parts)
                    key, parts = at, []
                elif e["event"] != "delta":
                    parts = []
                parts.append(text)
                role = e["role"] or ""
            if key:
                yield render(*key, role, parts)
        yield from _written(messages(), pa.schema(fields), "formatted")

    order = ["conv_id", "turn", "seq", "role", "text"]
    return (events.select("conv_id", "turn", "seq", "role", "text", "event").repartition("conv_id")
            .sortWithinPartitions(*order)
            .mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says: ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed per turn), ``loss_chars`` and ``loss_sha256`` of all text under the loss mask, and ``formatted_chars``.

    Digests grow turn by turn, so a conversation is never held whole.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = dict.fromkeys(names, pa.int64()) | dict.fromkeys(["turns_sha256", "loss_sha256"], pa.string())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            out = turns = loss = None
            for row in _rows(batches):
                if out is None or out["conv_id"] != row["conv_id"]:
                    if out:
                        yield out | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
                    out = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                text = row["formatted"]
                for role, body in read_turns(text):
                    turns.update(f"{role}\n{body}\n".encode())
                    out["n_turns"] += 1
                learnt = unescaped(text[row["loss_start"]:row["loss_end"]])
                loss.update(learnt.encode())
                out["loss_chars"] += len(learnt)
                out["formatted_chars"] += len(text)
            if out:
                yield out | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
        yield from _written(conversations(), pa.schema(kinds))

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
