"""Format chats as prefix trees, so that leading turns shared by several conversations are computed only once.

A *sequence* is one tree serialized in depth-first order, with one node per turn. A token's position id is its
position in its own conversation, and it attends to the earlier tokens of its node and to the intervals of
the node's ancestors. A model therefore sees each conversation exactly as it would in isolation. Conversations
with identical turns are deduplicated into one *path*, which is stored once with a conversation count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    count,
    expr,
    lag,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starsift.llm import arrays, chat_template
from starsift.llm.batches import map_partitions
from starsift.llm.documents import SPANS_SCHEMA, text_or_empty
from starsift.llm.tables import store
from starsift.llm.vocabulary import Vocabulary, broadcast_vocabulary
from starsift.operators.skew import skew_join

SEQUENCE_SCHEMA = f"""
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, parent: int, n_conversations: long, ancestors: {SPANS_SCHEMA}>>,
    paths array<struct<path_id: binary, last_node: int, n_conversations: long>>"""

_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class ChatTrees:
    """Training ``sequences`` in ``SEQUENCE_SCHEMA``, and ``members``, which maps each ``conv_id`` to its ``path_id``."""

    sequences: DataFrame
    members: DataFrame

    def by_conversation(self, paths_df: DataFrame) -> DataFrame:
        """Expand one row per ``path_id`` into one row per ``conv_id``."""
        return skew_join(self.members, paths_df, "path_id").drop("path_id")


def format_conversations(
    turns: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 32_768
) -> ChatTrees:
    """Convert ``(conv_id, turn, role, text)`` rows into training sequences.

    Template markers are added as dedicated tokens at the end of the vocabulary. The loss mask covers the text of
    assistant turns, and a node's ``n_conversations`` is the loss weight that compensates for sharing it. A tree is
    split across sequences only if it exceeds ``max_tokens``, and each sequence repeats the ancestors it needs.
    A conversation that exceeds the limit by itself gets its own sequence; nothing is truncated.

    Null texts and roles are treated as empty, and rows with a null id form one conversation. Turns are ordered by
    turn number (nulls first), then by role and text, and duplicate rows become repeated turns. Different texts
    with the same turn number and role are all kept, but may reduce prefix sharing. Other columns are ignored,
    and empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(
        turns.sparkSession, tokenizer_path, chat_template.MARKERS
    )
    message_columns = [
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    ]
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.select(
        expr("struct(bigint(conv_id) AS conv_id) AS conversation"),
        "turn",
        *message_columns,
    )
    path_summaries = store(
        _summarize_paths(turns, longest_token=Vocabulary(vocabulary).byte_lengths.max())
    )
    unique_paths = _deduplicate_and_group_paths(path_summaries, max_tokens)

    # Only paths that share a prefix are shuffled again. Sorting them gives a depth-first traversal of their tree.
    standalone_paths = _collect_paths(
        turns, unique_paths.where("group IS NULL")
    ).withColumn("group", xxhash64("path_id"))
    grouped_paths = _collect_paths(
        turns, unique_paths.where("group IS NOT NULL")
    ).repartition("group")
    ordered_paths = standalone_paths.union(
        grouped_paths.sortWithinPartitions("group", "path", "path_id")
    )
    sequences = map_partitions(
        ordered_paths,
        partial(_pack_sequences, shipped=vocabulary, max_tokens=max_tokens),
        SEQUENCE_SCHEMA,
    )
    return ChatTrees(
        sequences, path_summaries.select("conversation.conv_id", "path_id")
    )


def decode_paths(sequences: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode the tokens that each path's last token attends to, as ``(path_id, formatted, turns, loss_text)``.

    ``turns`` lists roles and texts, and ``loss_text`` is all text under the loss mask, unescaped. Null roles and
    texts decode to empty strings, and repeated or very long turns are returned in full and in order. Duplicate
    sequences produce duplicate rows. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(
        sequences.sparkSession, tokenizer_path, chat_template.MARKERS
    )
    schema = "path_id binary, formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    projected_df = sequences.select("token_ids", "loss_mask", "nodes", "paths")
    return map_partitions(
        projected_df, partial(_decode_path_batches, shipped=vocabulary), schema
    )


def decode_conversations(
    trees: ChatTrees, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode one row per ``conv_id``, including a null id. Edge cases are handled as in ``decode_paths``."""
    return trees.by_conversation(decode_paths(trees.sequences, tokenizer_path))


def _collect_paths(turns: DataFrame, selected_paths: DataFrame) -> DataFrame:
    """Replace each selected conversation with its ``path``: an ordered array of its roles and texts."""
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    path = transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias("path")
    return (
        turns.join(selected_paths, "conversation")
        .groupBy(selected_paths.columns)
        .agg(path)
        .drop("conversation")
    )


def _summarize_paths(turns: DataFrame, longest_token: int) -> DataFrame:
    """Return ``(conversation, path_id, nodes, weight)``, where each node is a prefix hash up to and including its turn.

    ``weight`` is a lower bound on the last turn's token count: two markers, plus one per space-terminated word.
    """
    min_tokens_expr = f"2 + greatest(regexp_count(text, '[!-~] '), octet_length(text) DIV {longest_token}) AS weight"
    hashed_turns = turns.selectExpr(
        "conversation",
        "turn",
        "role",
        "unhex(left(sha2(text, 256), 32)) AS said",
        min_tokens_expr,
    )
    turn_window = Window.partitionBy("conversation").orderBy("turn", "role", "said")
    prefix_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Tied turns are ordered by digest here but by text in a path, so the path id includes the tie flag.
    turns_json_expr = "to_json(sort_array(collect_list((depth, role, said, is_tied))))"
    return (
        hashed_turns.withColumn("depth", row_number().over(turn_window))
        .withColumn(
            "is_tied",
            struct("turn", "role") == lag(struct("turn", "role")).over(turn_window),
        )
        .withColumn(
            "node", bit_xor(xxhash64("depth", "role", "said")).over(prefix_window)
        )
        .groupBy("conversation")
        .agg(
            expr(f"unhex(left(sha2({turns_json_expr}, 256), 32)) AS path_id"),
            expr("sort_array(collect_list((depth, node))).node AS nodes"),
            max_by("weight", "depth").alias("weight"),
        )
    )


def _deduplicate_and_group_paths(
    path_summaries: DataFrame, max_tokens: int
) -> DataFrame:
    """Return ``(conversation, path_id, n_conversations, group)``, with ``group`` set for paths that share a prefix.

    Paths are grouped by their first turn. If their last turns alone show that the tree below a node exceeds
    ``max_tokens``, the node's subtrees are hash-partitioned into several groups.
    """
    representative = F.min(struct("conversation", "nodes", "weight")).alias("first")
    paths = path_summaries.groupBy("path_id").agg(
        representative, count("*").alias("n_conversations")
    )
    paths = store(paths.select("path_id", "n_conversations", "first.*"))
    nodes = paths.selectExpr("*", "posexplode(nodes) AS (level, node)")
    nodes = nodes.selectExpr(
        "conversation", "weight", "level", "node", "get(nodes, level + 1) AS child"
    )
    node_stats = nodes.groupBy("node").agg(
        expr(f"least(ceil(sum(weight) / {max_tokens}), count(*)) AS n_shares"),
        expr("count_if(level = 0) > 1 AS is_shared_root"),
    )
    grouping_nodes = node_stats.where("is_shared_root OR n_shares > 1").select(
        "node", "n_shares"
    )
    group_expr = (
        "max_by(xxhash64(node, pmod(zeroifnull(child), n_shares)), level) AS group"
    )
    groups = (
        skew_join(nodes, grouping_nodes, "node")
        .groupBy("conversation")
        .agg(expr(group_expr))
    )
    return store(paths.drop("nodes", "weight").join(groups, "conversation", "left"))


class _SequenceBuilder:
    """Builds a prefix tree from paths added in depth-first order, branching only from its rightmost path."""

    def __init__(self) -> None:
        self.nodes, self.paths, self.n_tokens = [], [], 0
        self._path, self._pieces = [], []

    def add(
        self,
        path_id: bytes,
        n_conversations: int,
        turns: list[tuple[np.ndarray, bool]],
        n_shared: int,
    ) -> None:
        """Add a path of ``(token_ids, is_trained)`` turns that shares its first ``n_shared`` with the previous path."""
        del self._path[n_shared:]
        for ids, is_trained in turns[len(self._path) :]:
            self._add_node(ids, is_trained)
        for node in self._path:
            self.nodes[node]["n_conversations"] += n_conversations
        self.paths.append(
            {
                "path_id": path_id,
                "last_node": self._path[-1],
                "n_conversations": n_conversations,
            }
        )

    def _add_node(self, ids: np.ndarray, is_trained: bool) -> None:
        parent = self._path[-1] if self._path else None
        ancestors = [] if parent is None else _attention_intervals(self.nodes[parent])
        position = sum(span["end"] - span["start"] for span in ancestors)
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[1:-1] = is_trained
        self._pieces.append((ids, np.arange(position, position + len(ids)), loss_mask))
        self._path.append(len(self.nodes))
        start, self.n_tokens = self.n_tokens, self.n_tokens + len(ids)
        self.nodes.append(
            dict(
                start=start,
                end=self.n_tokens,
                parent=parent,
                n_conversations=0,
                ancestors=ancestors,
            )
        )

    def row(self) -> dict:
        ids, positions, loss_mask = map(np.concatenate, zip(*self._pieces))
        token_columns = {
            "token_ids": ids,
            "position_ids": positions,
            "loss_mask": loss_mask,
        }
        return token_columns | {"nodes": self.nodes, "paths": self.paths}


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    *earlier, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*earlier, {"start": last["start"], "end": node["end"]}]
    return [*earlier, last, {"start": node["start"], "end": node["end"]}]


def _to_column_batches(rows: Iterator[dict]) -> Iterator[dict]:
    def to_column(values: list) -> list | pa.Array:
        return (
            arrays.to_list_array(values)
            if isinstance(values[0], np.ndarray)
            else values
        )

    for row_batch in batched(rows, _ROWS_PER_BATCH):
        yield {
            name: to_column([row[name] for row in row_batch]) for name in row_batch[0]
        }


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], shipped: Broadcast, max_tokens: int
) -> Iterator[dict]:
    vocabulary = Vocabulary(shipped)

    def encode_turn(turn: dict) -> tuple[np.ndarray, bool]:
        rendered = chat_template.render_turn(turn["role"], turn["text"])
        return vocabulary.encode(rendered), turn["role"] == chat_template.TRAINED_ROLE

    def iter_sequences() -> Iterator[dict]:
        builder = _SequenceBuilder()
        prev_row = {"group": None}
        turns = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            n_shared = (
                arrays.common_prefix_length(row["path"], prev_row["path"])
                if row["group"] == prev_row["group"]
                else 0
            )
            turns[n_shared:], prev_row = map(encode_turn, row["path"][n_shared:]), row
            n_new_tokens = sum(len(ids) for ids, _ in turns[n_shared:])
            exceeds_limit = (
                n_new_tokens > 0 and builder.n_tokens + n_new_tokens > max_tokens
            )
            if builder.nodes and (n_shared == 0 or exceeds_limit):
                yield builder.row()
                builder = _SequenceBuilder()
            builder.add(row["path_id"], row["n_conversations"], turns, n_shared)
        if builder.nodes:
            yield builder.row()

    return _to_column_batches(iter_sequences())


def _iter_path_tokens(
    batch: pa.RecordBatch,
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield each path's id, its token ids, and the token ids selected by the loss mask."""
    token_columns = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask")
    )
    for ids, loss_mask, nodes, paths in zip(
        *token_columns, batch["nodes"].to_pylist(), batch["paths"].to_pylist()
    ):
        for path in paths:
            attended_spans = [
                slice(span["start"], span["end"])
                for span in _attention_intervals(nodes[path["last_node"]])
            ]
            path_tokens, path_loss_mask = (
                np.concatenate([values[span] for span in attended_spans])
                for values in (ids, loss_mask)
            )
            yield path["path_id"], path_tokens, path_tokens[path_loss_mask]


def _decode_path_batches(
    batches: Iterator[pa.RecordBatch], shipped: Broadcast
) -> Iterator[dict]:
    vocabulary = Vocabulary(shipped)
    for path_batch in batched(
        chain.from_iterable(map(_iter_path_tokens, batches)), _ROWS_PER_BATCH
    ):
        path_ids, *token_columns = zip(*path_batch)
        formatted, loss_texts = (
            vocabulary.decode(arrays.to_list_array(id_arrays))
            for id_arrays in token_columns
        )
        yield {
            "path_id": path_ids,
            "formatted": formatted,
            "turns": list(map(chat_template.parse_turns, formatted)),
            "loss_text": list(map(chat_template.unescape, loss_texts)),
        }
