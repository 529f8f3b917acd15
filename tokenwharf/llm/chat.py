"""Render a conversation once per participant, with that participant as the assistant and the rest as named users."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenwharf.llm.ranges import RangePartitioner
from tokenwharf.llm.tasks import batch_by_size, broadcast_model
from tokenwharf.llm.tokenizer import Tokenizer
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import materialize

_RANGE_BYTES = 2**23
_TOKENS_PER_BATCH = 2**20
# Approximate size of the markers and role added to each message.
_MESSAGE_OVERHEAD_BYTES = 32
_RENDERED_SCHEMA = (
    "conv_id bigint, perspective string, part bigint, n_messages bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, token_ids array<int>, loss_mask array<boolean>"
)
_ARROW_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "perspective": pa.string(),
        "part": pa.int64(),
        "n_messages": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """Chat template that renders a message as `opening`, role, newline, text, `closing`, newline.

    The two markers use the first two IDs after the tokenizer's vocabulary, so message text cannot inject them.

    Attributes:
        narrators: non-participant speakers, whose name is used as their role in every perspective.
        unknown_speaker: the fallback for messages with a null speaker.
        part_bytes: longer conversations are split at message boundaries into parts of about this size.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    narrators: tuple[str, ...] = ("system", "tool")
    unknown_speaker: str = "unknown"
    part_bytes: int = 2**17

    def role(self, speaker: str, perspective: str | None) -> str:
        if speaker in self.narrators:
            return speaker
        return (
            "assistant"
            if speaker == perspective
            else f"user name={json.dumps(speaker, ensure_ascii=False)}"
        )


def rotate_perspectives(
    turns: DataFrame,
    tokenizer: Tokenizer,
    chat_format: ChatFormat = ChatFormat(),
    speaker_col: str = "role",
) -> DataFrame:
    """Build one training example per `conv_id`, participant (`perspective`) and conversation `part`.

    `turns` must have `conv_id`, `turn`, `text` and the column named by `speaker_col`. Each example has `n_messages`,
    the rendered `text` with its `loss_spans` in code points, and `token_ids` with their `loss_mask`. The loss covers
    only that participant's text and closing markers, so each participant message is trained on exactly once.
    Tasks process a conversation one part at a time, and a perspective's parts together cover the whole conversation.

    Messages are ordered by `turn` (nulls last), then by speaker and text hash. Null text is treated as empty, and
    identical rows are deduplicated. Rows with a null `conv_id` form one conversation. A conversation without
    participants yields an example with a null perspective and no loss. Other columns are ignored.
    """
    messages = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.col("turn").cast("bigint"),
        F.coalesce(
            F.col(speaker_col).cast("string"), F.lit(chat_format.unknown_speaker)
        ).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sizes = messages.groupBy("conversation").agg(F.sum(_message_bytes()).alias("size"))
    oversized_keys = materialize(
        sizes.filter(F.col("size") > chat_format.part_bytes).select("conversation")
    )

    single_part = _group_messages(
        lookup(messages, oversized_keys, "conversation", "left_anti").withColumn(
            "part", F.lit(0).cast("bigint")
        )
    )
    participants = F.array_except(
        "messages.speaker", F.lit(list(chat_format.narrators)).cast("array<string>")
    )
    conversations = single_part.withColumn("perspective", F.explode_outer(participants))
    if not oversized_keys.isEmpty():
        multipart_messages = materialize(
            lookup(messages, oversized_keys, "conversation", "left_semi").distinct()
        )
        participant_messages = multipart_messages.filter(
            ~F.col("speaker").isin(*chat_format.narrators)
        )
        perspectives = participant_messages.select(
            "conversation", F.col("speaker").alias("perspective")
        ).distinct()
        parts = _group_messages(_with_parts(multipart_messages, chat_format.part_bytes))
        conversations = conversations.unionByName(
            lookup(
                parts,
                materialize(perspectives),
                "conversation",
                "left",
                multipart_messages,
            )
        )

    broadcast_tokenizer = broadcast_model(turns.sparkSession, tokenizer)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        examples = _generate_examples(rows, broadcast_tokenizer.value, chat_format)
        for group in batch_by_size(
            examples, lambda example: len(example["token_ids"]), _TOKENS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(group, _ARROW_RENDERED_SCHEMA)

    return conversations.select(
        "conversation.conv_id", "perspective", "part", "messages"
    ).mapInArrow(render_batches, _RENDERED_SCHEMA)


def _with_parts(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each message a `part` by byte offset: its offset within its range plus the size of earlier ranges."""
    sort_key = F.struct("conversation.conv_id", *_message_sort_keys())
    with_ranges = messages.withColumn(
        "range",
        RangePartitioner.of(messages, sort_key, _message_bytes(), _RANGE_BYTES).number(
            sort_key
        ),
    )
    range_window = Window.partitionBy("conversation", "range").orderBy(sort_key)
    range_sizes = with_ranges.groupBy("conversation", "range").agg(
        F.sum(_message_bytes()).alias("size")
    )
    range_offset = F.sum("size").over(
        Window.partitionBy("conversation").orderBy("range")
    ) - F.col("size")
    with_offsets = with_ranges.join(
        range_sizes.withColumn("earlier", range_offset), ["conversation", "range"]
    )
    byte_offset = (
        F.col("earlier") + F.sum(_message_bytes()).over(range_window) - _message_bytes()
    )
    return with_offsets.withColumn("part", F.floor(byte_offset / part_bytes))


def _group_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = F.sort_array(
        F.collect_set(F.struct(*_message_sort_keys(), "text"))
    )
    return messages.groupBy("conversation", "part").agg(
        sorted_messages.alias("messages")
    )


def _message_sort_keys() -> list[Column]:
    return [
        F.isnull("turn").alias("unplaced"),
        F.col("turn"),
        F.col("speaker"),
        F.xxhash64("text").alias("tie"),
    ]


def _message_bytes() -> Column:
    return (
        F.octet_length("text").cast("bigint")
        + F.octet_length("speaker")
        + _MESSAGE_OVERHEAD_BYTES
    )


def _generate_examples(
    rows: Iterator[dict], tokenizer: Tokenizer, chat_format: ChatFormat
) -> Iterator[dict]:
    """Yield one example per row. Perspectives of the same part are consecutive and share a tokenizer cache."""
    for _, perspectives in groupby(rows, key=itemgetter("conv_id", "part")):
        encode = cache(tokenizer.encode)
        for row in perspectives:
            yield row | _render(
                row["messages"],
                row["perspective"],
                chat_format,
                encode,
                opening_id=tokenizer.size,
            )


def _render(
    messages: Sequence[dict],
    perspective: str | None,
    chat_format: ChatFormat,
    encode: Callable,
    opening_id: int,
) -> dict:
    texts, spans, token_segments, segment_mask, offset = [], [], [], [], 0
    for message in messages:
        role = chat_format.role(message["speaker"], perspective) + "\n"
        is_assistant = message["speaker"] == perspective
        header = chat_format.opening + role
        body = message["text"] + chat_format.closing
        if is_assistant:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        texts.append(f"{header}{body}\n")
        offset += len(texts[-1])
        token_segments += [
            [opening_id],
            encode(role),
            encode(message["text"]),
            [opening_id + 1],
            encode("\n"),
        ]
        segment_mask += [False, False, is_assistant, is_assistant, False]
    return {
        "n_messages": len(messages),
        "text": "".join(texts),
        "loss_spans": spans,
        "token_ids": np.concatenate(token_segments).astype(np.int32),
        "loss_mask": np.repeat(
            segment_mask, [len(segment) for segment in token_segments]
        ),
    }
