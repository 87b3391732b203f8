"""Link quoted passages to the messages they come from, and order conversations by reply.

Quote marks at the start of a line give its nesting level.  Each quoted line and
passage is normalised and hashed, and joined with the first message of the
conversation that wrote it itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import sequence_hashes, word_hashes
from quire.operators.graph import component_labels

_QUOTED = re.compile(r"((?:[ \t]?>)+)[ \t]?(.*)", re.DOTALL)


def levels(text: str | None) -> list[tuple[int, str]]:
    """Nesting level and content of every line; 0 is the message's own text."""
    found = []
    for line in (text or "").splitlines():
        quoted = _QUOTED.match(line)
        found.append((quoted[1].count(">"), quoted[2]) if quoted else (0, line))
    return found


def passages(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Every line, and every run of lines of one level that no blank line breaks."""
    found, run = [], []
    for level, line in [*lines, (-1, "")]:
        if run and (level != run[0][0] or not line.strip()):
            found += [*run, (run[0][0], " ".join(text for _, text in run))] if len(run) > 1 else run
            run = []
        if line.strip():
            run.append((level, line))
    return found


def own_text(text: str | None) -> str | None:
    """A message without its quoted lines; a message without quotes is unchanged."""
    lines = levels(text)
    return "\n".join(line for level, line in lines if level == 0).strip() if any(level for level, _ in lines) else text


def _passages(batches):
    for batch in batches:
        rows, texts = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for level, passage in passages(levels(text)):
                rows.append((i, level))
                texts.append(passage)
        words, offsets = word_hashes(texts)
        digests = sequence_hashes(words, offsets[:-1], offsets[1:]).view(np.int64)
        out = [(i, level, int(digests[j])) for j, (i, level) in enumerate(rows)
               if offsets[j + 1] > offsets[j]]
        at, level, digest = zip(*out, strict=True) if out else ([], [], [])
        at = pa.array(at, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(at), batch.column("turn").take(at), pa.array(level, pa.int32()), pa.array(digest, pa.int64())],
            names=["conv_id", "turn", "level", "passage"])


def _without_quotes(batches):
    for batch in batches:
        at = batch.schema.get_field_index("content")
        content = pa.array([own_text(t) for t in batch.column("content").to_pylist()], pa.string())
        yield batch.set_column(at, "content", content)


def reply_order(messages: DataFrame) -> DataFrame:
    """``(conv_id, thread, turn, reply_to, role, content)``, sorted by conversation, thread and turn.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A message
    replies to the latest earlier turn whose own text it quotes at the outermost
    level it could be linked at.  ``thread`` is the first turn of the messages
    that replies connect, so a reply stands with what it answers.  ``content`` is
    the text without quoted lines; null stays null.  Messages without a
    conversation or turn are threads of their own.  Repeated rows are kept.
    """
    found = messages.select("conv_id", "turn", "text").mapInArrow(
        _passages, messages.select("conv_id", "turn").schema.add("level", "integer").add("passage", "long"))
    origin = found.filter("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("origin"))
    linked = found.filter("level > 0").join(origin, ["conv_id", "passage"]).filter("origin < turn")
    parent = linked.groupBy("conv_id", "turn").agg(F.min(F.struct("level", (-F.col("origin")).alias("back"))).alias("best"))
    parent = parent.select("conv_id", "turn", (-F.col("best")["back"]).alias("reply_to"))
    name = lambda turn: F.format_string("%d:%020d", F.col("conv_id"), F.col(turn))
    labels = component_labels(parent.select(name("turn").alias("src"), name("reply_to").alias("dst")))
    threads = labels.select(F.split("node", ":")[0].cast("long").alias("conv_id"), F.split("node", ":")[1].cast("long").alias("turn"),
                            F.split("component", ":")[1].cast("long").alias("thread"))
    rows = messages.select("conv_id", "turn", "role", F.col("text").alias("content"))
    rows = rows.mapInArrow(_without_quotes, rows.schema)
    ordered = rows.join(threads, ["conv_id", "turn"], "left").join(parent, ["conv_id", "turn"], "left")
    return ordered.select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", "content").orderBy(
        "conv_id", "thread", "turn")
