"""Incremental token counting that avoids re-encoding whole documents after edits.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. Each document
stores a segment tree of character and token counts, whose leaves are short chunks of whole
pre-tokens. An edit locates the affected leaves using the character sums, re-encodes only those
leaves, and updates their ancestors.

Leaves end only where the two adjacent characters force a pre-token boundary regardless of the
surrounding text. An edit therefore affects at most one character of context on either side.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.texts import apply_in_slices
from reelhouse.operators.batches import register_module_by_value
from reelhouse.operators.joins import broadcast_if_small, get_shuffle_parallelism
from reelhouse.operators.unions import safe_union_by_name
from reelhouse.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

LEAF_CHARS = 192
EDITS_PER_ROUND = 1 << 16
# Pre-tokenization pattern used by GPT-2 and related tokenizers.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
EDITS_SCHEMA = "array<struct<start: long, n_deleted: long, inserted: string>>"

_PRE_TOKEN_REGEX = regex.compile(PRE_TOKEN_PATTERN)
_FORCED_BOUNDARY_REGEX = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})"
)
# The tokenizer's regex engine overflows on whitespace runs much longer than this.
_MAX_MATCH_LENGTH = 1 << 14
_SUMS_TYPE = pa.list_(pa.int32())


class TokenCounter:
    """Counts tokens using the BPE merge ranks from a `.tiktoken` file."""

    def __init__(self, ranks: bytes):
        self._ranks, self._encodings = ranks, {}

    @classmethod
    def load(cls, path: str) -> TokenCounter:
        return cls(Path(path).read_bytes())

    def count(self, text: str) -> int:
        if len(text) <= _MAX_MATCH_LENGTH:
            return len(self._encoding(PRE_TOKEN_PATTERN).encode_ordinary(text))
        encode_pre_token = self._encoding(r"(?s).+").encode_ordinary
        return sum(
            len(encode_pre_token(pre_token))
            for pre_token in _PRE_TOKEN_REGEX.findall(text)
        )

    def __reduce__(self) -> tuple:
        """Serialize only the ranks for executors, omitting the cached encodings."""
        return type(self), (self._ranks,)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            lines = map(bytes.split, self._ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self._encodings[pattern] = tiktoken.Encoding(
                "counted", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern]


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root; n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(
        cls, text: str, counter: TokenCounter, leaf_chars: int = LEAF_CHARS
    ) -> SegmentTree:
        return cls(
            *map(_build_sum_tree, _compute_leaf_counts(text, counter, leaf_chars))
        )

    def edit(
        self,
        new_text: str,
        start: int,
        end: int,
        counter: TokenCounter,
        leaf_chars: int = LEAF_CHARS,
    ) -> int:
        """Update the tree after start:end of the old text was replaced to produce `new_text`.

        Return the number of characters re-encoded.
        """
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_start = self._leaf_at(min(end, max(self.chars[1] - 1, 0)))
        region = new_text[
            region_start : last_start
            + self.chars[last_leaf]
            + len(new_text)
            - self.chars[1]
        ]
        for sums, leaves in zip(
            (self.chars, self.tokens), _compute_leaf_counts(region, counter, leaf_chars)
        ):
            _replace_leaves(sums, first_leaf, last_leaf, leaves)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character `position`."""
        node, start = 1, 0
        while (node := 2 * node) < len(self.chars):
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node // 2, start


def count_tokens(
    docs: DataFrame, counter: TokenCounter, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return (doc_id, text, tree, n_tokens) for each row. Store the result to apply edits later.

    Null text becomes an empty string with 0 tokens, and invalid UTF-8 is replaced with U+FFFD.
    Special tokens are encoded as ordinary text. Rows with null or duplicate ids are each counted.
    Other columns are ignored, long texts are read in full, and empty input produces empty output.
    """

    def build_trees(texts: pa.Array) -> pa.Array:
        return _trees_to_arrow(
            [SegmentTree.of(text, counter, leaf_chars) for text in texts.to_pylist()]
        )

    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    tree = apply_in_slices(
        build_trees, "struct<chars: array<int>, tokens: array<int>>", "text"
    )
    return texts.withColumn("tree", tree).withColumn(
        "n_tokens", _get_total_tokens(F.col("tree"))
    )


def apply_edits(
    token_counts: DataFrame,
    edits: Column,
    counter: TokenCounter,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply `edits` to the output of `count_tokens`, adding n_tokens_before and n_chars_encoded.

    `edits` is an array of (start, n_deleted, inserted), measured in code points. Edits are applied
    sequentially, each clamped to the bounds of the current text. Null edits and edits with a null
    start are skipped. A null n_deleted deletes nothing, and a null inserted inserts nothing.
    """
    return _apply_edit_round(
        token_counts.select(*_unedited_columns(), edits.alias("edits")),
        counter,
        leaf_chars,
    )


def apply_edit_log(
    token_counts: DataFrame,
    edit_log: DataFrame,
    counter: TokenCounter,
    leaf_chars: int = LEAF_CHARS,
    edits_per_turn: int = EDITS_PER_ROUND,
) -> DataFrame:
    """Apply a table of (doc_id, edit_no, start, n_deleted, inserted) edits, as in `apply_edits`.

    Edits are deduplicated, ordered by these columns, and applied to every row with a matching
    doc_id. Edits with a null or unmatched doc_id are ignored. Documents with more than
    `edits_per_turn` edits are processed in multiple rounds, which bounds row size without affecting
    the result.
    """
    sort_columns = ["edit_no", "start", "n_deleted", "inserted"]
    edit_log = (
        edit_log.select("doc_id", *sort_columns)
        .filter(F.isnotnull("doc_id"))
        .distinct()
    )
    round_column = F.floor(F.col("n_earlier") / edits_per_turn).alias("turn")
    rounds = _add_edit_index(edit_log, sort_columns).groupBy("doc_id", round_column)
    edit = F.struct("edit_no", F.struct(*sort_columns[1:]).alias("edit"))
    rounds = rounds.agg(F.sort_array(F.collect_list(edit))["edit"].alias("edits"))
    rounds, metrics = materialize_with_metrics(rounds, "edit-turns", last=F.max("turn"))

    def get_round_edits(round_index: int) -> DataFrame:
        return broadcast_if_small(rounds.filter(F.col("turn") == round_index))

    finished = []
    pending = token_counts.select(*_unedited_columns()).join(
        get_round_edits(0), "doc_id", "left"
    )
    for round_index in range(1, (metrics["last"] or 0) + 1):
        edited = materialize(_apply_edit_round(pending, counter, leaf_chars), "edited")
        finished.append(
            edited.join(get_round_edits(round_index), "doc_id", "left_anti")
        )
        pending = edited.join(get_round_edits(round_index), "doc_id")
    return safe_union_by_name(
        *finished, _apply_edit_round(pending, counter, leaf_chars)
    )


def _add_edit_index(edit_log: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Add `n_earlier`, the zero-based index of each edit within its document.

    The log is range-partitioned so that no task receives all edits of a heavily edited document.
    Each partition continues at most one document from earlier partitions, which bounds the size of
    the broadcast offsets table.
    """
    partitioned = edit_log.repartitionByRange(
        get_shuffle_parallelism(edit_log.sparkSession), "doc_id", *sort_columns
    )
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "edit-ranges"
    )
    group_keys = ["doc_id", "range"]
    offset = F.sum("count").over(Window.partitionBy("doc_id").orderBy("range")) - F.col(
        "count"
    )
    offsets = (
        partitioned.groupBy(*group_keys)
        .count()
        .select(*group_keys, offset.alias("n_carried"))
    )
    with_offsets = partitioned.join(
        F.broadcast(offsets.filter("n_carried > 0")), group_keys, "left"
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_columns)) - 1
    )
    return with_offsets.withColumn("n_earlier", F.zeroifnull("n_carried") + local_index)


def _unedited_columns() -> list[Column | str]:
    n_tokens_before = F.col("n_tokens")
    n_encoded = F.lit(0).cast("long")
    metric_columns = [
        n_tokens_before.alias("n_tokens_before"),
        n_encoded.alias("n_chars_encoded"),
    ]
    return ["doc_id", "text", "tree", *metric_columns]


def _apply_edit_round(
    docs: DataFrame, counter: TokenCounter, leaf_chars: int
) -> DataFrame:
    """Apply the `edits` column to documents that earlier rounds may already have edited."""

    def apply_batch_edits(
        texts: pa.Array, trees: pa.Array, edits: pa.Array
    ) -> pa.Array:
        texts, n_encoded = texts.to_pylist(), [0] * len(texts)
        trees = [SegmentTree(**sums) for sums in trees.to_pylist()]
        for row, row_edits in enumerate(edits.to_pylist()):
            for edit in row_edits or ():
                if edit and edit["start"] is not None:
                    text = texts[row]
                    start = min(max(edit["start"], 0), len(text))
                    end = min(start + max(edit["n_deleted"] or 0, 0), len(text))
                    texts[row] = text[:start] + (edit["inserted"] or "") + text[end:]
                    n_encoded[row] += trees[row].edit(
                        texts[row], start, end, counter, leaf_chars
                    )
        columns = [
            pa.array(texts, pa.string()),
            _trees_to_arrow(trees),
            pa.array(n_encoded, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "tree", "n_chars_encoded"])

    tree_type = docs.schema["tree"].dataType.simpleString()
    return_type = f"struct<text: string, tree: {tree_type}, n_chars_encoded: long>"
    edited = apply_in_slices(
        apply_batch_edits,
        return_type,
        "text",
        "tree",
        F.col("edits").cast(EDITS_SCHEMA),
    )
    return docs.withColumn("edited", edited).select(
        "doc_id",
        "edited.text",
        "edited.tree",
        _get_total_tokens(F.col("edited.tree")).alias("n_tokens"),
        "n_tokens_before",
        (F.col("n_chars_encoded") + F.col("edited.n_chars_encoded")).alias(
            "n_chars_encoded"
        ),
    )


def _get_total_tokens(tree: Column) -> Column:
    return tree["tokens"][1].cast("long")


def _trees_to_arrow(trees: list[SegmentTree]) -> pa.Array:
    chars = [tree.chars for tree in trees]
    tokens = [tree.tokens for tree in trees]
    columns = [pa.array(chars, _SUMS_TYPE), pa.array(tokens, _SUMS_TYPE)]
    return pa.StructArray.from_arrays(columns, ["chars", "tokens"])


def _compute_leaf_counts(
    text: str, counter: TokenCounter, leaf_chars: int
) -> tuple[list[int], list[int]]:
    chunks = list(_split_into_chunks(text, leaf_chars))
    return list(map(len, chunks)), list(map(counter.count, chunks))


def _split_into_chunks(text: str, leaf_chars: int) -> Iterator[str]:
    """Split text into leaf chunks at forced pre-token boundaries.

    A chunk is split only once it reaches twice `leaf_chars`, so most edits keep the tree's shape.
    """
    start = 0
    while len(text) - start >= 2 * leaf_chars:
        if not (boundary := _FORCED_BOUNDARY_REGEX.search(text, start + leaf_chars)):
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    n_slots = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * n_slots + leaves + [0] * (n_slots - len(leaves))
    _update_ancestor_sums(sums, n_slots, n_slots + len(leaves) - 1)
    return sums


def _replace_leaves(sums: list[int], first: int, last: int, leaves: list[int]) -> None:
    """Replace leaves `first` through `last`, rebuilding from stored counts if they don't fit."""
    if (n_free_slots := last + 1 - first - len(leaves)) < 0:
        all_leaves = sums[len(sums) // 2 : first] + leaves + sums[last + 1 :]
        sums[:] = _build_sum_tree([leaf for leaf in all_leaves if leaf])
    else:
        sums[first : last + 1] = leaves + [0] * n_free_slots
        _update_ancestor_sums(sums, first, last)


def _update_ancestor_sums(sums: list[int], first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
