"""Render and parse a chat template with a loss mask, using only DataFrame operations.

A turn is ``<turn>role``, a newline, the text, ``</turn>`` and a newline. ``&`` and ``<`` in roles
and texts are escaped as character references, as are newlines in roles. Message content therefore
cannot inject a turn delimiter, and formatting round-trips exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from spinledger.llm.reply_trees import select_best_paths

TURN_START = "<turn>"
TURN_END = "</turn>\n"

_PATH_KEYS = ["conv_id", "branch"]
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "&#10;"}


def format_reply_trees(
    messages: DataFrame, n_branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each selected path as a row of ``conv_id, branch, leaf_id, score, text, loss_spans``.

    See ``reply_trees.select_best_paths`` for path selection and the handling of malformed rows. A
    null role or text is treated as empty. ``loss_spans`` gives the zero-based location of the text
    of each ``trained_role`` turn: ``start`` and ``length`` in code points, and ``byte_start`` and
    ``byte_length`` in UTF-8 bytes. Nothing is truncated, so each path (but not the whole tree) must
    fit in a single row; ``format_in_parts`` has no such limit.
    """
    return _format(select_best_paths(messages, n_branches), _PATH_KEYS, trained_role)


def format_in_parts(
    messages: DataFrame,
    turns_per_part: int = 1024,
    n_branches: int | None = 1,
    trained_role: str = "assistant",
) -> DataFrame:
    """Format paths like ``format_reply_trees``, with one row per zero-based ``part`` of a path.

    At most ``turns_per_part`` turns are aggregated at once, regardless of conversation length.
    Concatenating the parts in order gives the full text, and each part's ``loss_spans`` are
    relative to that part's text.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    part = call_function("div", col("turn"), lit(turns_per_part))
    turns = select_best_paths(messages, n_branches).withColumn("part", part)
    return _format(turns, [*_PATH_KEYS, "part"], trained_role)


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = split(substr(formatted_turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            escaped = text_bytes.substr(span["byte_start"] + 1, span["byte_length"])
            return _unescape(escaped.cast("string"))

        return transform(loss_spans, extract_span)

    # Bind the bytes to a lambda variable so the text is cast once rather than once per span.
    return transform(array(text).cast("array<binary>"), extract_spans)[0]


def _format(turns: DataFrame, keys: list[str], trained_role: str) -> DataFrame:
    """Aggregate turns by ``keys`` into rows of ``keys, leaf_id, score, text, loss_spans``."""
    header = concat(lit(TURN_START), _escape("role", _ROLE_ESCAPES), lit("\n"))
    running_window = Window.partitionBy(*keys).orderBy("turn")

    def span_columns(length_fn, prefix: str) -> list[Column]:
        start = (
            F.sum(length_fn("piece")).over(running_window)
            - len(TURN_END)
            - length_fn("body")
        )
        return [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]

    loss_span = struct(
        *span_columns(char_length, ""), *span_columns(octet_length, "byte_")
    )
    return (
        turns.withColumn("body", _escape("text", _TEXT_ESCAPES))
        .withColumn("piece", concat(header, "body", lit(TURN_END)))
        .withColumn("loss", when(col("role") == trained_role, loss_span))
        .groupBy(*keys, "leaf_id", "score")
        .agg(sort_array(collect_list(struct("turn", "piece", "loss"))).alias("turns"))
        .withColumn("text", array_join("turns.piece", ""))
        .withColumn("loss_spans", array_compact("turns.loss"))
        .drop("turns")
    )


def _escape(col_name: str, escapes: dict[str, str]) -> Column:
    text = coalesce(col_name, lit(""))
    for character, reference in escapes.items():
        text = replace(text, lit(character), lit(reference))
    return text


def _unescape(text: Column) -> Column:
    for character, reference in reversed(_ROLE_ESCAPES.items()):
        text = replace(text, lit(reference), lit(character))
    return text
