"""Format conversations for training and find each turn in the output.

The template is a black box: any function from a list of turns to a string.
Rendering the first one, two, three ... turns and comparing consecutive
outputs shows where each turn lies, and whether the template rewrites what it
had rendered before.  A probe in place of a turn's text shows where in the
turn the text itself begins and ends, which gives the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
"""Role and text."""

PROBE = "\uf8ff"
"""A private-use character that stands for a turn's text while the text is located."""

_CONTROL = r"\[{0}/?INST\]|<{0}/?s>|<{0}</?SYS>>"
_PLAIN, _ESCAPED = re.compile(_CONTROL.format(r"\\*")), re.compile(_CONTROL.format(r"\\+"))
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string, so that a text can't end its own turn."""
    return _PLAIN.sub(lambda m: m.group(0)[0] + "\\" + m.group(0)[1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m.group(0)[0] + m.group(0)[2:], text)


def role_line(role: str) -> str:
    """The role on one line; line breaks and backslashes are written with a backslash."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def role_of(line: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m.group(1) == "n" else m.group(1), line))


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between ``<s>`` and ``</s>``, its role on the first line."""
    return "".join(f"<s>{role_line(role)}\n{escape(text)}</s>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """Turns of a conversation in the default template, read back from its text alone."""
    return [(role_of(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate_turns(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """The output, each turn's span in it as (start, text start, text stop, stop), and the first turn that rewrote history.

    Where a turn changes earlier output, no position holds in the final text, so there are no spans.
    A text that the template drops or repeats has an empty span at the turn's end.
    """
    before, spans = "", []
    for k, (role, _) in enumerate(turns):
        output = template(turns[:k + 1])
        if not output.startswith(before):
            return template(turns), [], k
        probed = template([*turns[:k], (role, PROBE)])
        at = probed.find(PROBE, len(before))
        stop = len(output) - (len(probed) - at - 1)
        if at < 0 or probed.find(PROBE, at + 1) >= 0 or output[:at] != probed[:at]:
            at = stop = len(output)
        spans.append((len(before), at, stop, len(output)))
        before = output
    return before, spans, None


FORMATTED = (
    "conv_id long, formatted string, rewritten_at int, "
    "turns array<struct<role: string, start: int, text_start: int, text_stop: int, stop: int>>"
)


def _formatted(template: Callable[[list[Turn]], str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("role", "start", "text_start", "text_stop", "stop")
        for batch in batches:
            rows = []
            for conversation in batch.column(1).to_pylist():
                turns = [(t["role"] or "", t["text"] or "") for t in conversation]
                output, spans, rewritten = locate_turns(turns, template)
                rows.append((output, rewritten, [dict(zip(names, (role, *span))) for (role, _), span in zip(turns, spans)]))
            text, rewritten, found = zip(*rows) if rows else ((), (), ())
            kind = pa.list_(pa.struct([("role", pa.string()), *((n, pa.int32()) for n in names[1:])]))
            yield pa.record_batch(
                [batch.column(0), pa.array(text, pa.string()), pa.array(rewritten, pa.int32()), pa.array(found, kind)],
                names=["conv_id", "formatted", "rewritten_at", "turns"],
            )

    return run


def format_conversations(turns: DataFrame, template: Callable[[list[Turn]], str] = marked_turns) -> DataFrame:
    """One row per conversation: its formatted text and where each turn lies in it, in code points.

    Reads ``conv_id, turn, role, text``.  Turns come in the order of ``turn``,
    equal ones by role and text; a null role or text is empty; repeated rows are
    repeated turns.  ``rewritten_at`` is null unless the template changed
    earlier output, and ``turns`` is empty then.  An empty table gives no rows.
    """
    said = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said.alias("said"))
    return whole.mapInArrow(_formatted(template), FORMATTED)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, turns in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            read = read_turns(formatted)
            whole = "".join(f"{role}\n{text}\n" for role, text in read)
            loss = "".join(unescape(formatted[t["text_start"]:t["text_stop"]]) for t in turns if t["role"] == "assistant")
            digests = (hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (whole, loss))
            rows.append((len(read), *digests, len(loss), len(formatted)))
        n, turns_sha, loss_sha, loss_chars, chars = zip(*rows) if rows else [()] * 5
        yield pa.record_batch(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(turns_sha, pa.string()), pa.array(loss_chars, pa.int64()),
             pa.array(loss_sha, pa.string()), pa.array(chars, pa.int64())],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
        )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format with the default template and digest what can be read back: all turns, and the assistant's texts under the loss mask."""
    return format_conversations(turns).select("conv_id", "formatted", "turns").mapInArrow(
        _digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
