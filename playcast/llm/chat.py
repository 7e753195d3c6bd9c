"""Format conversations as ChatML training text with a loss mask.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To prevent
special-token injection, ``<`` followed by zero or more backslashes and ``|`` is escaped with an
extra backslash, which parsing removes. Roles are percent-encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playcast.llm.reply_trees import best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_ROW = 4096

_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPED = re.compile(r"<\\(\\*\|)")
_ROWS_PER_BATCH = 256


def format_trees(
    messages: DataFrame,
    paths_per_tree: int = 1,
    target_role: str = "assistant",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format each path selected by ``reply_trees.best_paths`` as one conversation.

    Returns ``conv_id``, ``branch``, ``n_parts``, ``part``, ``score``, ``n_turns``, ``text`` and
    ``loss_spans`` (the start and end of each ``target_role`` text, as zero-based code point
    offsets). A conversation with more than ``turns_per_row`` turns is split into ``n_parts`` rows,
    numbered from 0.
    """
    # Adding score to the keys would stop Spark from reusing the window's shuffle for the groupBy.
    keys = ["conv_id", "branch", "n_parts", "part"]
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = F.regexp_replace("text", r"<(\\*\|)", r"<\\$1")
    turns = best_paths(messages, paths_per_tree).withColumns(
        {
            "n_parts": F.ceil(F.col("length") / turns_per_row),
            "part": F.floor(F.col("turn") / turns_per_row),
            "skipped": F.length(header),
            "text": F.concat(header, body, F.lit(f"{TURN_END}\n")),
        }
    )
    end_offset = F.sum(F.length("text")).over(Window.partitionBy(*keys).orderBy("turn"))
    span = F.struct(
        (end_offset - F.length("text") + F.col("skipped")).alias("start"),
        (end_offset - len(TURN_END) - 1).alias("end"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "text")))
    return (
        turns.withColumn("span", F.when(F.col("role") == target_role, span))
        .groupBy(*keys)
        .agg(
            F.max("score").alias("score"),
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["text"], "").alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def unescape(text: str) -> str:
    """Restore the original text of a formatted turn."""
    return _ESCAPED.sub(r"<\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unquote_plus(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]


def audit(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests of their turns and loss spans.

    Returns ``conv_id``, ``branch``, ``n_turns``, ``turns_sha256`` (over each newline-terminated
    role and text), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans),
    and ``formatted_chars``. Only multi-part conversations are shuffled. Their parts are streamed in
    order, so a conversation does not have to fit in memory.
    """
    keys = ["conv_id", "branch"]
    digest_schema = StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    schema = StructType([*formatted.select(*keys).schema.toNullable(), *digest_schema])
    arrow_schema = to_arrow_schema(schema)

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for part in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        conversations = groupby(parts, lambda part: {key: part[key] for key in keys})
        rows = (key | _compute_digests(conv_parts) for key, conv_parts in conversations)
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    def audit_parts(parts: DataFrame) -> DataFrame:
        return parts.select(*keys, "text", "loss_spans").mapInArrow(
            audit_batches, schema
        )

    is_single_part = F.col("n_parts") == 1
    sorted_parts = (
        formatted.where(~is_single_part)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "part")
    )
    return audit_parts(formatted.where(is_single_part)).union(audit_parts(sorted_parts))


def _compute_digests(parts: Iterable[dict]) -> dict[str, object]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        text, turns = part["text"], parse(part["text"])
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{body}\n" for role, body in turns).encode())
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += len(turns)
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
