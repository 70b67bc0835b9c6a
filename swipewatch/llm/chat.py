r"""Pack conversations into token prefix trees, so that shared leading turns are computed once in training.

A turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. The two special tokens use the first ids after
the vocabulary, so no text can encode to them. They are also escaped inside roles and texts, so that the
decoded form is unambiguous too.

Conversations that share their first turn with another are sorted by their turn hashes, which gives a
depth-first traversal of their prefix tree. Range partitioning can split that order at any point, which avoids
skew when a large share of the corpus has the same first turn or even the same conversation. Each task
streams its partition into trees of bounded size. A conversation with a unique first turn has nothing to
merge with and skips the sort. Very long conversations are split at turn boundaries into chunks called
chapters, so that no task has to hold an entire one in memory.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    left,
    lit,
    min_by,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.llm.batches import SLICE_BYTES, unpack_binary
from swipewatch.llm.byte_bpe import BpeCodec, serialise_model
from swipewatch.llm.columns import broadcast_if_small, cache_per_worker, sanitised_text
from swipewatch.llm.tables import MULTILINGUAL_RANKS, read_ranked_tokens
from swipewatch.operators.hot_keys import KeySplit, running_sum, salted_join
from swipewatch.sources.folders import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TREE_SCHEMA = (
    "tree_id long, chapter long, token_ids array<int>, position_ids array<long>, loss_mask array<boolean>,"
    " nodes array<struct<start int, end int, parent int, weight int, attends array<struct<start int, end int>>>>,"
    " conversations array<struct<conv_id long, node int, n_tokens long>>"
)
CHAPTER_SCHEMA = "conv_id long, chapter long, turns array<struct<role string, text string>>, loss_text string, formatted string"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_TURN_OVERHEAD_BYTES = 32
_SORT_PREFIX_CHARS = 64


def escape(text: str) -> str:
    r"""Escape special token strings `<|...|>` by inserting an extra backslash between `<` and `|`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


class _PrefixTree:
    """A prefix tree to which conversations are added in depth-first order, each as a list of (ids, mask)."""

    def __init__(self, chapter: int):
        self.chapter = chapter
        self.size = 0
        self.conversations = []
        self._nodes = []
        self._turns = []
        self._positions = []
        self._trail = []

    def shared_turns(self, turns: list[tuple]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        pairs = enumerate(zip(self._trail, turns, strict=False))
        mismatches = (
            depth
            for depth, (node, (ids, _)) in pairs
            if not np.array_equal(self._turns[node][0], ids)
        )
        return next(mismatches, min(len(self._trail), len(turns)))

    def has_room(self, turns: list[tuple], prefix_len: int, max_tokens: int) -> bool:
        """Return whether the turns after the first `prefix_len` fit within the tree's token limit."""
        prefix_tokens, new_tokens = (
            sum(len(ids) for ids, _ in part)
            for part in (turns[:prefix_len], turns[prefix_len:])
        )
        # If the tree or the conversation alone exceeds the limit, separating them would only duplicate the prefix.
        exempt_tokens = (
            prefix_tokens
            if max(self.size, prefix_tokens + new_tokens) > max_tokens
            else 0
        )
        return not new_tokens or self.size + new_tokens - exempt_tokens <= max_tokens

    def add(self, conv_id: int | None, turns: list[tuple], prefix_len: int) -> None:
        """Add a conversation, reusing the existing nodes for its first `prefix_len` turns."""
        del self._trail[prefix_len:]
        position = sum(len(ids) for ids, _ in turns[:prefix_len])
        for ids, mask in turns[prefix_len:]:
            parent = self._trail[-1] if self._trail else None
            start, end = self.size, self.size + len(ids)
            attention_spans = (
                [] if parent is None else list(self._nodes[parent]["attends"])
            )
            attention_spans.append(
                (
                    (
                        attention_spans.pop()[0]
                        if attention_spans and attention_spans[-1][1] == start
                        else start
                    ),
                    end,
                )
            )
            self._trail.append(len(self._nodes))
            self._nodes.append(
                {
                    "start": start,
                    "end": end,
                    "parent": parent,
                    "weight": 0,
                    "attends": attention_spans,
                }
            )
            self._turns.append((ids, mask))
            self._positions.append(np.arange(position, position + len(ids)))
            self.size, position = end, position + len(ids)
        for node in self._trail:
            self._nodes[node]["weight"] += 1
        self.conversations.append((conv_id, self._trail[-1], position))

    def row(self) -> dict:
        """Return the tree as a row matching `TREE_SCHEMA`."""
        ids, masks = map(np.concatenate, zip(*self._turns, strict=True))
        token_fields = {
            "token_ids": ids,
            "position_ids": np.concatenate(self._positions),
            "loss_mask": masks,
        }
        key_fields = {"tree_id": self.conversations[0][0], "chapter": self.chapter}
        return (
            key_fields
            | token_fields
            | {"nodes": self._nodes, "conversations": self.conversations}
        )


def _tree_bytes(tree: dict) -> int:
    return 4 * len(tree["token_ids"]) + len(tree["conversations"])


def _batch_by_size(
    rows: Iterable[dict], size_fn: Callable[[dict], int]
) -> Iterator[list[dict]]:
    """Group consecutive rows into batches of roughly `SLICE_BYTES`."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        if (size := size + size_fn(row)) >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _encode_chapters(
    batches: Iterable[pa.RecordBatch], codec: BpeCodec, learn_end: bool
) -> Iterator[tuple]:
    """Yield each chapter's row with the token ids and loss mask of each of its turns."""
    start_ids = [codec.size]
    end_ids = [codec.size + 1, *codec.encode(pa.array(["\n"]))[0].as_py()]

    def encode_texts(texts: list[str]) -> Iterator[np.ndarray]:
        encoded = codec.encode(pa.array(texts, pa.large_string()))
        ids = encoded.values.to_numpy()
        return (ids[start:end] for start, end in pairwise(encoded.offsets.to_numpy()))

    def assemble_turn(turn: dict, header: np.ndarray, body: np.ndarray) -> tuple:
        ids = np.concatenate([start_ids, header, body, end_ids], dtype=np.int32)
        mask = np.zeros(len(ids), bool)
        mask[1 + len(header) : 1 + len(header) + len(body) + learn_end] = (
            turn["role"] == "assistant"
        )
        return ids, mask

    input_rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for rows in _batch_by_size(input_rows, lambda row: row["bytes"]):
        turns = [turn for row in rows for turn in row["turns"]]
        headers = encode_texts([_escape_role(turn["role"]) + "\n" for turn in turns])
        encoded = map(
            assemble_turn,
            turns,
            headers,
            encode_texts([escape(turn["text"]) for turn in turns]),
        )
        yield from ((row, list(islice(encoded, len(row["turns"])))) for row in rows)


def _build_trees(
    chapters: Iterable[tuple], max_tokens: int, max_conversations: int
) -> Iterator[dict]:
    tree = _PrefixTree(0)
    for row, turns in chapters:
        prefix_len = tree.shared_turns(turns)
        if (
            not prefix_len
            or not tree.has_room(turns, prefix_len, max_tokens)
            or len(tree.conversations) >= max_conversations
        ):
            if tree.size:
                yield tree.row()
            tree, prefix_len = _PrefixTree(row["chapter"]), 0
        tree.add(row["conv_id"], turns, prefix_len)
    if tree.size:
        yield tree.row()


def _decode_trees(
    batches: Iterable[pa.RecordBatch], tokens: pa.Array
) -> Iterator[dict]:
    """Decode trees into `CHAPTER_SCHEMA` rows. `tokens` maps ids to bytes and ends with the two special tokens."""
    for tree in (tree for batch in batches for tree in batch.to_struct_array()):
        ids, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("token_ids", "loss_mask")
        )
        is_loss_text = mask & (ids < len(tokens) - 2)
        for conversation in tree["conversations"].as_py():
            attention_spans = tree["nodes"][conversation["node"]]["attends"].as_py()
            attended_indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in attention_spans]
            )
            data, offsets = unpack_binary(tokens.take(ids[attended_indices]))
            formatted = str(data, "utf-8")
            loss_spans = offsets[
                np.flatnonzero(np.diff(is_loss_text[attended_indices])) + 1
            ].reshape(-1, 2)
            yield {
                "conv_id": conversation["conv_id"],
                "chapter": tree["chapter"].as_py(),
                "turns": [
                    (_unescape_role(role), unescape(text))
                    for role, text in _TURN_PATTERN.findall(formatted)
                ],
                "loss_text": "".join(
                    unescape(str(data[start:end], "utf-8"))
                    for start, end in loss_spans.tolist()
                ),
                "formatted": formatted,
            }


def _map_rows(
    df: DataFrame,
    make_resource: Callable,
    map_fn: Callable,
    size_fn: Callable,
    schema_ddl: str,
) -> DataFrame:
    """Generate rows with `map_fn(batches, resource)` via `mapInArrow`, calling `make_resource` once per worker."""
    get_resource = cache_per_worker(df.sparkSession, make_resource)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in _batch_by_size(map_fn(batches, get_resource()), size_fn)
        )

    return df.mapInArrow(map_batches, schema_ddl)


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Select each turn's `conversation`, sort key (`place`), content (`said`), content `hash` and size in `bytes`."""
    role = sanitised_text("role")
    text = sanitised_text()
    sort_prefixes = (left(column, lit(_SORT_PREFIX_CHARS)) for column in (role, text))
    return turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        struct(
            col("turn").isNull(), "turn", *sort_prefixes, xxhash64(role, text)
        ).alias("place"),
        struct(role.alias("role"), text.alias("text")).alias("said"),
        xxhash64(role, text).alias("hash"),
        (octet_length(role) + octet_length(text) + _TURN_OVERHEAD_BYTES).alias("bytes"),
    )


def _summarise_conversations(keyed_turns: DataFrame, chapter_bytes: int) -> DataFrame:
    """Materialize one row per `conversation` with its first turn's hash (`opening`) and an `is_long` flag."""
    first_turn_hash = min_by("hash", "place").alias("opening")
    is_long = (F.sum("bytes") > chapter_bytes).alias("is_long")
    return materialize(
        keyed_turns.groupBy("conversation").agg(first_turn_hash, is_long), "outlines"
    )


def _collect_turns(keyed_turns: DataFrame) -> DataFrame:
    """Collect the ordered `turns` and total `bytes` for each `conv_id` and `chapter`."""
    turns = sort_array(collect_list(struct("place", "said")))["said"].alias("turns")
    chapters = keyed_turns.groupBy("conversation", "chapter").agg(
        turns, F.sum("bytes").alias("bytes")
    )
    return chapters.select("conversation.conv_id", "chapter", "turns", "bytes")


def _sort_depth_first(keyed_turns: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return whole conversations, sorted so that those with a common prefix are adjacent."""
    shared_first_turns = summaries.groupBy("opening").count().where(col("count") > 1)
    mergeable_keys = salted_join(
        summaries, shared_first_turns, ["opening"], ["conversation"]
    ).select("conversation")
    mergeable_keys, unsplit_turns = materialize(
        mergeable_keys, "sharing"
    ), keyed_turns.withColumn("chapter", lit(0).cast("long"))
    singletons, mergeable = (
        _collect_turns(unsplit_turns.join(mergeable_keys, "conversation", how))
        for how in ("left_anti", "left_semi")
    )
    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    partitioned = mergeable.withColumn("path", path).repartitionByRange(
        "path", "conv_id"
    )
    return singletons.union(
        partitioned.sortWithinPartitions("path", "conv_id").drop("path")
    )


def _split_into_chapters(
    keyed_turns: DataFrame, key_split: KeySplit, chapter_bytes: int
) -> DataFrame:
    """Split conversations into chapters of roughly `chapter_bytes` and repartition them across tasks."""
    with_totals = key_split.running(keyed_turns, bytes_so_far=running_sum("bytes"))
    with_chapter = with_totals.withColumn(
        "chapter", floor((col("bytes_so_far") - col("bytes")) / chapter_bytes)
    )
    return _collect_turns(with_chapter.repartition("conversation", "chapter"))


def _offset_position_ids(trees: DataFrame) -> DataFrame:
    """Offset position ids by the token count of preceding chapters. Expects materialized, single-chapter trees."""
    chapters = trees.select("chapter", inline("conversations"))
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("conv_id").orderBy("chapter")
    ) - col("n_tokens")
    offsets = chapters.select(
        struct(col("conv_id").alias("tree_id"), "chapter").alias("part"),
        preceding_tokens.alias("before"),
    )
    later_chapters = (
        trees.where("chapter > 0")
        .withColumn("part", struct("tree_id", "chapter"))
        .join(offsets, "part")
    )
    shifted = later_chapters.withColumn(
        "position_ids",
        transform("position_ids", lambda position: position + col("before")),
    )
    return trees.where("chapter = 0").union(shifted.select(*trees.columns))


def build_prefix_trees(
    turns: DataFrame,
    ranks_path: str = MULTILINGUAL_RANKS,
    max_tokens: int = 16_384,
    max_conversations: int = 4096,
    learn_end: bool = False,
    chapter_bytes: int = 1 << 20,
) -> DataFrame:
    """Merge conversations that share leading turns into training sequences, one row per tree.

    Each input row is a turn; duplicates are kept. Turns are ordered by `turn` with nulls last, then by role
    and text prefix, then by hash. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Partitioning affects how conversations are assigned to trees, but not their decoded
    content. Text is never truncated, and empty input produces no trees.

    Args:
        turns: Materialized rows of `conv_id`, `turn`, `role` and `text`, scanned repeatedly; other columns are ignored.
        ranks_path: Path to a `.tiktoken` file.
        max_tokens: Maximum tokens per tree. A longer conversation is not truncated; in its tree, the prefix shared
            with an incoming conversation does not count towards the limit. One that adds no tokens always fits.
        max_conversations: Maximum conversations per tree; additional ones start a new tree.
        learn_end: Whether the loss also covers the end token of an assistant turn.
        chapter_bytes: Larger conversations are never merged, and are split into rows of roughly this many bytes.

    Returns:
        `tree_id`: the id of the tree's first conversation.
        `token_ids`: the tokens of each turn, stored once in depth-first order.
        `position_ids`: each token's position within its own conversations.
        `loss_mask`: true for assistant text.
        `nodes`: one per turn, with its token span (`start`, `end`), its `parent`, its loss `weight` (the number
            of conversations that include it), and the spans it `attends` to causally: its ancestors and itself.
        `conversations`: each `conv_id` with its last `node` and its `n_tokens` in this tree.
        `is_long`: whether the tree is one `chapter` of a conversation larger than `chapter_bytes`. If so, its
            positions continue from the preceding chapters, all of whose tokens are also its ancestors.
    """
    make_codec = partial(BpeCodec, serialise_model(read_ranked_tokens(ranks_path)))

    def to_trees(chapters: DataFrame, conversation_limit: int) -> DataFrame:
        def build_partition_trees(
            batches: Iterable[pa.RecordBatch], codec: BpeCodec
        ) -> Iterator[dict]:
            return _build_trees(
                _encode_chapters(batches, codec, learn_end),
                max_tokens,
                conversation_limit,
            )

        return _map_rows(
            chapters, make_codec, build_partition_trees, _tree_bytes, TREE_SCHEMA
        )

    keyed_turns = _with_turn_positions(turns)
    summaries = _summarise_conversations(keyed_turns, chapter_bytes)
    key_split = KeySplit.plan(keyed_turns, ["conversation"], ["place"])
    flagged_turns = key_split.join(
        keyed_turns,
        broadcast_if_small(summaries.where("is_long").drop("opening")),
        "left",
    )
    short_conversations = _sort_depth_first(
        flagged_turns.where(col("is_long").isNull()), summaries.where("not is_long")
    )
    chapter_trees = _offset_position_ids(
        materialize(
            to_trees(
                _split_into_chapters(
                    flagged_turns.where("is_long"), key_split, chapter_bytes
                ),
                1,
            ),
            "chapters",
        )
    )
    merged_trees = to_trees(short_conversations, max_conversations)
    return merged_trees.withColumn("is_long", lit(False)).union(
        chapter_trees.withColumn("is_long", lit(True))
    )


def read_conversations(
    trees: DataFrame, ranks_path: str = MULTILINGUAL_RANKS
) -> DataFrame:
    """Decode each chapter of each conversation from the tokens that its last turn attends to.

    Returns:
        `conv_id`, `chapter`, its unescaped `turns`, the unescaped `loss_text` selected by the loss mask, and the
        `formatted` text.
    """
    tokens = pa.array(
        [*read_ranked_tokens(ranks_path), TURN_START.encode(), TURN_END.encode()],
        pa.large_binary(),
    )
    projected = trees.select(
        "chapter", "token_ids", "loss_mask", "nodes", "conversations"
    )
    return _map_rows(
        projected,
        lambda: tokens,
        _decode_trees,
        lambda row: len(row["formatted"]),
        CHAPTER_SCHEMA,
    )
