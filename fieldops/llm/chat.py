"""Chat formatting by token-level assembly.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are escaped and encoded separately,
and the turn markers are inserted as reserved ids just above the vocabulary. As a result, no token spans
a text boundary, and input text cannot inject a marker into either the token ids or the decoded output.
"""

import functools
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.errors import SetupError
from fieldops.llm.arrays import (
    balanced_slices,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    to_list_array,
)
from fieldops.llm.tables import read_conversations
from fieldops.llm.tasks import Batches, map_batches, map_column
from fieldops.llm.tokenizing import (
    BYTE_TOKENIZER,
    TokenizerFile,
    encode_texts,
    make_json_backend,
    load_json_tokenizer,
)
from fieldops.llm.words import TEXT_BATCH_BYTES
from fieldops.operators.joins import null_safe_join
from fieldops.operators.ordering import add_running_total
from fieldops.scratch import materialize, materialize_for_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLES = ("assistant",)
PART_BYTES = 1 << 20

_FRAME_CHARS = len(f"{TURN_START}\n{TURN_END}\n")
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_ROUND_TRIP_PROBE = " A\tb\r\n\n  é \U0001f600\x00"

# Control strings begin with "<|". Escaping inserts a backslash between the two characters, even if some are already there.
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED_CONTROL = re.compile(r"<\\(\\*)\|")
_ESCAPED_IN_ROLE = re.compile(r"\\([\\n])")


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_CONTROL.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    """Escape a role, including its newlines, since a newline terminates the role header."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return _ESCAPED_IN_ROLE.sub(
        lambda match: match[1].replace("n", "\n"), unescape(role)
    )


class ChatTemplate:
    """Encodes conversations to token ids and decodes them back. Requires a lossless tokenizer."""

    def __init__(self, file: TokenizerFile):
        if file.suffix != ".json":
            raise SetupError("chat formatting needs a .json tokenizer")
        self._tokenizer = load_json_tokenizer(file)
        self._tokenizer.encode_special_tokens = True
        self._library = make_json_backend(self._tokenizer)
        self.start_id = self._tokenizer.get_vocab_size()
        self.end_id = self.start_id + 1
        probe_ids, newline_ids = self._library([_ROUND_TRIP_PROBE, "\n"])
        if (
            len(newline_ids) != 1
            or self._tokenizer.decode(probe_ids) != _ROUND_TRIP_PROBE
        ):
            raise SetupError(
                "chat formatting needs a byte-level tokenizer, which can give back every text"
            )
        self._newline_id = newline_ids[0]

    def assemble(
        self, conversations: pa.ListArray, loss_roles: Sequence[str], loss_on_end: bool
    ) -> pa.StructArray:
        """Build ``input_ids`` and ``loss_mask`` for each conversation, given as a list of turns."""
        turns = conversations.flatten()
        roles = turns.field("role").to_pylist()
        texts = turns.field("text").to_pylist()
        header_ids, header_lengths = encode_texts(
            self._library, pa.array([f"{_escape_role(role)}\n" for role in roles])
        )
        body_ids, body_lengths = encode_texts(
            self._library, pa.array(list(map(escape, texts)))
        )

        turn_offsets = lengths_to_offsets(1 + header_lengths + body_lengths + 2)
        turn_starts = turn_offsets[:-1]
        body_starts = turn_offsets[:-1] + 1 + header_lengths
        body_ends = turn_offsets[1:] - 2
        ids = np.full(turn_offsets[-1], self._newline_id, np.int32)
        ids[turn_starts], ids[body_ends] = self.start_id, self.end_id
        (
            ids[concat_ranges(turn_starts + 1, header_lengths)],
            ids[concat_ranges(body_starts, body_lengths)],
        ) = (header_ids, body_ids)

        is_loss_turn = np.array([role in loss_roles for role in roles])
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[body_starts[is_loss_turn]] += 1
        mask_deltas[body_ends[is_loss_turn] + loss_on_end] -= 1
        mask = mask_deltas.cumsum(dtype=np.int8) > 0

        offsets = turn_offsets[
            lengths_to_offsets(np.asarray(conversations.value_lengths()))
        ]
        return pa.StructArray.from_arrays(
            [to_list_array(ids, offsets), to_list_array(mask, offsets)],
            ["input_ids", "loss_mask"],
        )

    def _decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted chat text, including the turn markers."""
        markers = {self.start_id: TURN_START, self.end_id: TURN_END}
        runs = itertools.pairwise(run_offsets(np.maximum(ids, self.start_id - 1)))
        return "".join(
            markers.get(ids[start]) or self._decode(ids[start:end])
            for start, end in runs
        )

    def masked_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped texts selected by the loss mask, concatenated without a separator."""
        mask = mask & (ids < self.start_id)
        runs = itertools.pairwise(run_offsets(mask))
        return "".join(
            unescape(self._decode(ids[start:end])) for start, end in runs if mask[start]
        )


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Parse formatted chat text and yield the original role and text of each turn."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(f"{TURN_END}\n").partition("\n")
        yield _unescape_role(role), unescape(text)


@functools.lru_cache(maxsize=1)
def worker_template(file: TokenizerFile) -> ChatTemplate:
    """Return the chat template, cached per Python worker for reuse across tasks."""
    return ChatTemplate(file)


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` and ``is_split``. The distributed running total is computed only for conversations over ``part_bytes``."""
    sized_turns = turns.withColumn(
        "size", F.octet_length("role") + F.octet_length("text") + _FRAME_CHARS
    )
    conv_sizes = sized_turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_ids = materialize_for_join(
        conv_sizes.where(F.col("size") > part_bytes).select("conv_id")
    )
    unsplit_cols = {"part": F.lit(0).cast("bigint"), "is_split": F.lit(False)}
    if oversized_ids.isEmpty():
        return turns.withColumns(unsplit_cols)
    turns_to_split = null_safe_join(
        sized_turns, oversized_ids, ["conv_id"], "left_semi"
    ).withColumn("serial", F.monotonically_increasing_id())
    turns_with_offsets = add_running_total(
        materialize(turns_to_split),
        ["conv_id"],
        [*_TURN_ORDER, "serial"],
        "size",
        "start",
    )
    split_turns = turns_with_offsets.selectExpr(
        *turns.columns, f"start div {part_bytes} AS part", "true AS is_split"
    )
    return (
        null_safe_join(turns, oversized_ids, ["conv_id"], "left_anti")
        .withColumns(unsplit_cols)
        .unionByName(split_turns)
    )


def format_chats(
    turns: DataFrame,
    tokenizer: str = BYTE_TOKENIZER,
    loss_roles: Sequence[str] = LOSS_ROLES,
    loss_on_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``is_split``, ``input_ids`` and ``loss_mask``. The mask covers the texts of
    ``loss_roles``, plus their end markers if ``loss_on_end`` is set. Each conversation produces one row unless
    it exceeds ``part_bytes``, in which case it is split at turn boundaries into rows of about that size.
    Concatenating them in ``part`` order restores the conversation. A single text is never split or truncated.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Turns
    are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept as separate turns. Empty
    input returns an empty result. Other columns are ignored, regardless of name.
    """
    file, loss_roles = TokenizerFile.read(tokenizer), tuple(loss_roles)
    worker_template(file)

    def encode_conversations(conversations: pa.ListArray) -> pa.Array:
        sizes = (
            np.asarray(pc.binary_length(conversations.flatten().field("text")))
            + _FRAME_CHARS
        )
        slices = balanced_slices(
            row_sums(
                sizes, lengths_to_offsets(np.asarray(conversations.value_lengths()))
            ),
            TEXT_BATCH_BYTES,
        )
        template = worker_template(file)
        return pa.concat_arrays(
            [
                template.assemble(conversations[batch_slice], loss_roles, loss_on_end)
                for batch_slice in slices
            ]
        )

    normalized_turns = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    group_keys = ["conv_id", "part", "is_split"]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    tokens = map_column(
        turns.sparkSession,
        encode_conversations,
        "turns",
        "input_ids array<int>, loss_mask array<boolean>",
    )
    parts = (
        _assign_parts(normalized_turns, part_bytes)
        .groupBy(*group_keys)
        .agg(sorted_turns)
    )
    return parts.select(*group_keys, tokens.alias("tokens")).select(
        *group_keys, "tokens.*"
    )


def _summarize_conversation(
    template: ChatTemplate, parts: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = num_tokens = loss_tokens = 0
    for ids, mask in parts:
        formatted_text = template.render(ids)
        loss_text = template.masked_text(ids, mask)
        for role, text in parse_turns(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            num_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted_text)
        num_tokens += len(ids)
        loss_tokens += int(mask.sum())
    return (
        num_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        num_tokens,
        loss_tokens,
    )


def _iter_token_rows(
    batches: Batches,
) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    for batch in batches:
        (ids, offsets), (mask, _) = from_list_array(
            batch["input_ids"]
        ), from_list_array(batch["loss_mask"])
        for conv_id, (start, end) in zip(
            batch["conv_id"].to_pylist(), itertools.pairwise(offsets), strict=True
        ):
            yield conv_id, ids[start:end], mask[start:end]


def audit_chats(chats: DataFrame, tokenizer: str = BYTE_TOKENIZER) -> DataFrame:
    """Decode and summarize the output of :func:`format_chats`, so that it can be verified as lossless.

    Returns, per conversation: the turn count; a SHA-256 over each turn's role, newline, text and newline; the
    code point count and SHA-256 of the text selected by the loss mask; and the length in code points and in
    tokens. Only split conversations are shuffled, and their parts are hashed incrementally.
    """
    file = TokenizerFile.read(tokenizer)
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
    )
    column_names = [field.split()[0] for field in schema.split(",")]

    def audit_batches(batches: Batches) -> Batches:
        conversations = itertools.groupby(
            _iter_token_rows(batches), key=lambda row: row[0]
        )
        template = worker_template(file)
        summaries = (
            (conv_id, *_summarize_conversation(template, (row[1:] for row in rows)))
            for conv_id, rows in conversations
        )
        for rows in itertools.batched(summaries, 4096):
            conv_ids, *summary_cols = zip(*rows, strict=True)
            yield pa.record_batch(
                [pa.array(conv_ids, pa.int64()), *map(pa.array, summary_cols)],
                column_names,
            )

    split_chats = (
        chats.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(chats.where("NOT is_split"), audit_batches, schema).union(
        map_batches(split_chats, audit_batches, schema)
    )


def format_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize all conversations, with a loss mask over the assistant's texts."""
    return format_chats(read_conversations(spark, input_dir))
