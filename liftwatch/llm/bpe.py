"""BPE encoding and decoding. Long texts are split into a binary tree of spans that are encoded in parallel."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, lit, md5, octet_length, sequence
from tokenizers import Tokenizer

from liftwatch.llm.tasks import Shared, with_computed_columns, map_slices
from liftwatch.llm.words import (
    TokenizedTexts,
    to_list,
    counts_to_offsets,
    counts_to_segment_ids,
)
from liftwatch.settings import BROADCAST_BYTES

# Token ids are packed as little-endian uint32, the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")
# Consecutive tokens that must match between a boundary window and a span before they can be spliced.
MIN_MATCHING_TOKENS = 8
# Number of words in each worker's token cache, at about 150 bytes per entry.
WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 48


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    leaf_bytes: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each full text as the `tokenizers` library does, without truncation, padding or added special tokens.

    Texts larger than ``leaf_bytes`` are recursively halved, regardless of whitespace boundaries, into
    leaves of about that size. The leaves are encoded in separate tasks, and `merge_spans` merges them
    pairwise up the tree. Shorter texts form a single leaf and are encoded without a shuffle.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, packed as `ID_TYPE`. ``with_decoded`` adds the output
    of `decode` in the same pass. Null and empty texts have no tokens. Each input row yields one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input yields no rows.
    """
    codec = _broadcast_codec(docs, tokenizer_file)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    id_field = f"doc_id {texts.dtypes[0][1]}"
    schema = (
        f"{id_field}, n_tokens long, token_ids binary"
        + ", decoded string" * with_decoded
    )

    def build_output(doc_ids: pa.Array, packed: pa.Array) -> list:
        n_tokens = (
            pc.binary_length(packed).to_numpy().astype(np.int64) // ID_TYPE.itemsize
        )
        return [
            doc_ids,
            n_tokens,
            packed,
            *([codec.value.decode(packed)] if with_decoded else []),
        ]

    def split_documents(batch: pa.RecordBatch) -> list:
        leaves_by_doc = [
            split_into_leaves(text, leaf_bytes) for text in to_list(batch["text"])
        ]
        keys = batch.select(["doc_id", "digest"]).take(
            counts_to_segment_ids([len(doc_leaves) for doc_leaves in leaves_by_doc])
        )
        leaf_indices, leaf_texts = zip(
            *(pair for doc_leaves in leaves_by_doc for pair in enumerate(doc_leaves))
        )
        return [*keys.columns, leaf_indices, leaf_texts]

    def merge_document(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        spans = [
            EncodedSpan(*leaf)
            for leaf in zip(
                to_list(leaves["text"]), unpack_token_ids(leaves["token_ids"])
            )
        ]
        columns = build_output(
            leaves["doc_id"][:1],
            pa.array([merge_leaves(spans, codec.value).ids.tobytes()]),
        )
        return pa.table([*columns, leaves["count"][:1]], names=[*output_cols, "count"])

    is_long = octet_length("text") > leaf_bytes
    short_docs = texts.filter(~is_long)
    long_docs = texts.filter(is_long).withColumn("digest", md5("text"))
    encoded_short = map_slices(
        short_docs,
        schema,
        lambda batch: build_output(batch["doc_id"], codec.value.encode(batch["text"])),
    )
    output_cols = encoded_short.columns
    leaves = map_slices(
        long_docs, f"{id_field}, digest string, leaf int, text string", split_documents
    )
    distinct_leaves = leaves.groupBy(*leaves.columns).count()
    encoded_leaves = with_computed_columns(
        distinct_leaves,
        "token_ids binary",
        lambda batch: [codec.value.encode(batch["text"])],
    )
    encoded_long = encoded_leaves.groupBy("doc_id", "digest").applyInArrow(
        merge_document, f"{schema}, count long"
    )
    return encoded_short.union(
        encoded_long.withColumn("copy", explode(sequence(lit(1), "count"))).select(
            *output_cols
        )
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of the packed ``token_ids``, including special tokens.

    Null decodes to an empty string. Each row is decoded in full without a shuffle, including long texts and
    duplicates. Other columns pass through unchanged, even if null, and empty input yields no rows.
    """
    codec = _broadcast_codec(encoded, tokenizer_file)
    return with_computed_columns(
        encoded,
        "decoded string",
        lambda batch: [codec.value.decode(batch["token_ids"])],
        ["token_ids"],
    )


def unpack_token_ids(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(ids or b"", ID_TYPE) for ids in to_list(packed)]


class EncodedSpan(NamedTuple):
    """A span of text and its token ids when encoded without surrounding context."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Split the text into the smallest power-of-two number of leaves whose mean size is at most ``leaf_bytes``."""
    n_leaves = 1 << ((len(text.encode()) - 1) // leaf_bytes).bit_length()
    offsets = [0]
    for leaf_index in range(1, n_leaves):
        offsets.append(
            _skip_combining_marks(
                text, max(offsets[-1], leaf_index * len(text) // n_leaves), 1
            )
        )
    return [text[start:stop] for start, stop in pairwise([*offsets, len(text)])]


def merge_leaves(spans: Sequence[EncodedSpan], codec: Codec) -> EncodedSpan:
    """Recursively merge encoded leaves into a single span."""
    mid = len(spans) // 2
    if not mid:
        return spans[0]
    return merge_spans(
        merge_leaves(spans[:mid], codec), merge_leaves(spans[mid:], codec), codec
    )


def merge_spans(left: EncodedSpan, right: EncodedSpan, codec: Codec) -> EncodedSpan:
    """Merge two spans by re-encoding a window around their boundary, doubling its size until both sides match.

    A BPE encoding is determined by its adjacent token pairs, so two encodings that share a run of
    tokens at the same position can be spliced there. To find that position without character offsets,
    the window's left half is also encoded on its own. It starts where the window starts and ends where the
    left span ends, so tokens it shares with both the window's prefix and the span's suffix are aligned in
    all three. The right side works the same way. A span fully covered by the window needs no match.
    """
    context_chars = codec.reach
    while True:
        tail = left.text[
            _skip_combining_marks(
                left.text, max(0, len(left.text) - context_chars), -1
            ) :
        ]
        head = right.text[: _skip_combining_marks(right.text, context_chars, 1)]
        tail_ids, window_ids, head_ids = codec.ids_of([tail, tail + head, head])
        prefix_len = _common_prefix_length(window_ids, tail_ids)
        suffix_len = _common_prefix_length(
            window_ids[prefix_len:][::-1], head_ids[::-1]
        )
        left_overlap = (
            prefix_len
            + _common_prefix_length(left.ids[::-1], tail_ids[::-1])
            - len(tail_ids)
        )
        right_overlap = (
            suffix_len + _common_prefix_length(right.ids, head_ids) - len(head_ids)
        )
        if (left_overlap >= MIN_MATCHING_TOKENS or tail == left.text) and (
            right_overlap >= MIN_MATCHING_TOKENS or head == right.text
        ):
            parts = (
                left.ids[: len(left.ids) - len(tail_ids) + prefix_len],
                window_ids[prefix_len : len(window_ids) - suffix_len],
                right.ids[len(head_ids) - suffix_len :],
            )
            return EncodedSpan(left.text + right.text, np.concatenate(parts))
        context_chars *= 2


class Codec:
    """Tokenizer wrapper for Arrow arrays. Caches encodings per distinct word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._drops_white_space:
            return pa.array(
                [self._encode_text(text) for text in to_list(texts)], pa.binary()
            )
        words = TokenizedTexts.of(texts)
        return words.joined(
            pa.array(self._recall(to_list(words.vocabulary)), pa.binary())
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        sequences = unpack_token_ids(packed)
        if self._tokenizer.decoder is not None:
            return pa.array(
                [
                    self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                    for ids in sequences
                ]
            )
        tokens = self._tokens.take(np.concatenate(sequences))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                counts_to_offsets([len(ids) for ids in sequences]), tokens
            ),
            " ",
        )

    def ids_of(self, texts: Sequence[str]) -> list[np.ndarray]:
        return unpack_token_ids(self.encode(pa.array(texts, pa.string())))

    @cached_property
    def reach(self) -> int:
        """Initial window size, in characters on each side of a boundary. Large enough to contain any special token."""
        return max([64, *(2 * len(token) for token in self._added_tokens)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
        )

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _drops_white_space(self) -> bool:
        probe = " One two's  3 4\t! ?\n\vé\f\r. "
        no_token_spans_words = all(
            token.split() == [token] for token in self._added_tokens
        )
        return no_token_spans_words and self._encode_text(probe) == b"".join(
            self._encode_words(probe.split())
        )

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [packed[start:stop] for start, stop in pairwise(offsets.tolist())]

    def _recall(self, words: list[str]) -> list[bytes]:
        """Return token ids for distinct words, encoding cache misses. Words unused for two generations are evicted."""
        if 2 * len(self._recent) > WORD_CACHE_SIZE:
            self._recent, self._older = {}, self._recent
        recent = self._recent
        older = self._older
        cache_misses = []
        for word in words:
            if word not in recent:
                if (ids := older.pop(word, None)) is None:
                    cache_misses.append(word)
                else:
                    recent[word] = ids
        for batch in batched(cache_misses, 256):
            recent.update(zip(batch, self._encode_words(batch)))
        encoded_words = [recent[word] for word in words]
        for word in cache_misses:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del recent[word]
        return encoded_words


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Shared:
    if Path(tokenizer_file).stat().st_size > max(
        BROADCAST_BYTES.of(df.sparkSession), BROADCAST_BYTES.default
    ):
        raise ValueError(
            f"{tokenizer_file} is too large to broadcast; raise {BROADCAST_BYTES.key}"
        )
    return Shared(
        df.sparkSession, Codec(Path(tokenizer_file).read_text(encoding="utf-8"))
    )


def _skip_combining_marks(text: str, offset: int, step: int) -> int:
    """Move a split offset out of a run of combining marks, which Unicode normalisation may reorder over any distance."""
    while 0 < offset < len(text) and unicodedata.category(text[offset]).startswith("M"):
        offset += step
    return offset


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_len] != right[:min_len], True)))
