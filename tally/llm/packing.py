"""Pack tokenised documents into training sequences of bounded length.

A document is cut into full sequences and a rest. The rests are packed by cost: attention over a
sequence costs a linear part for its tokens and a quadratic part for each document in it. Taking
the rests from the longest to the shortest, each goes to the cheapest sequence that still has room.
"""

from __future__ import annotations

import base64
import heapq
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from tally.llm.text_arrays import Block, blocks, gather_spans, span_hashes

SEQUENCE_TOKENS = 1024
QUADRATIC_COST = 1 / 1024  # of a pair of tokens, where a token's linear cost is 1
RESTS_PER_GROUP = 50_000
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
ENCODED_BYTES = 4 << 20
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class Encoder:
    """A byte-level BPE that turns whole columns of texts into token ids.

    No token spans a single space between two other characters, so texts are cut there and each
    distinct piece of a block is encoded once. Where a text spells out one of the ``special`` tokens, it gets
    that token's id; without them such strings are ordinary text.
    """

    def __init__(self, vocabulary: str, special: dict[str, int] | None = None):
        ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, vocabulary.splitlines())}
        self._encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special or {}
        )
        self._special = [token.encode() for token in special or {}]
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)

    @staticmethod
    def _piece_starts(block: Block) -> np.ndarray:
        """Mask of the positions where a piece starts: texts, and spaces that no token spans."""
        data = np.concatenate([np.zeros(3, np.uint8), block.data, np.zeros(1, np.uint8)])
        at = np.flatnonzero(block.data == 0x20) + 3
        white = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        # White space beyond ASCII starts with these bytes; other characters that do stay uncut.
        lead = data >= 0xE1
        lead &= data <= 0xE3
        two = data == 0xC2
        inner = ~(white[at - 1] | two[at - 2] | lead[at - 3])
        inner &= ~(white[at + 1] | two[at + 1] | lead[at + 1])
        starts = np.zeros(len(block.data) + 1, bool)
        starts[at[inner] - 3] = True
        starts[block.offsets] = True
        return starts[:-1]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's begin and end."""
        ids, bounds = self._encode_ordinary(block)
        whole = block.data.tobytes() if self._special else b""
        marked = {
            int(np.searchsorted(block.offsets, found.start(), "right")) - 1
            for token in self._special for found in re.finditer(re.escape(token), whole)
        }
        if not marked:
            return ids, bounds
        texts = np.split(ids, bounds[1:-1])
        for i in marked:
            texts[i] = np.array(self._encoding.encode(block.text(i), allowed_special="all"), np.uint32)
        return np.concatenate(texts), np.cumsum([0, *map(len, texts)])

    def _encode_ordinary(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        mask = self._piece_starts(block)
        starts = np.flatnonzero(mask)
        lengths = np.diff(np.append(starts, len(block.data)))
        hashes = span_hashes(block.data, starts, starts + lengths, mask)
        heads = np.searchsorted(starts, block.offsets[:-1][np.diff(block.offsets) > 0])
        # A text's first piece has no space before it, so it is encoded on its own.
        hashes[heads] = np.arange(len(heads), dtype=np.uint64)
        _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        is_head = np.zeros(len(starts), bool)
        is_head[heads] = True
        alone = is_head[sample]
        ids, counts = [], np.empty(len(sample), np.int64)
        for k in np.flatnonzero(alone):
            piece = block.data[starts[sample[k]] : starts[sample[k]] + lengths[sample[k]]]
            own = self._encoding.encode_ordinary(piece.tobytes().decode("utf-8", "replace"))
            ids.append(np.array(own, np.uint32))
            counts[k] = len(own)
        order = [np.flatnonzero(alone), np.flatnonzero(~alone)]
        rest = sample[order[1]]
        if len(rest):
            joined = gather_spans(block.data, starts[rest], lengths[rest]).tobytes()
            own = self._encoding.encode_to_numpy(joined.decode("utf-8", "replace"), disallowed_special=())
            ends = np.searchsorted(np.cumsum(self._sizes[own]), np.cumsum(lengths[rest])) + 1
            counts[order[1]] = np.diff(ends, prepend=0)
            ids.append(own.astype(np.uint32))
        order = np.concatenate(order)
        begins = np.empty(len(sample), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        tokens = np.concatenate([[0], np.cumsum(counts[which])])
        all_ids = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        bounds = tokens[np.searchsorted(starts, block.offsets)]
        return gather_spans(all_ids, begins[which], counts[which]), bounds


def token_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    special_tokens: dict[str, int] | None = SPECIAL_TOKENS,
) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of a sequence and a rest.

    A null text is an empty one: its only id is ``end_id``. One row for each piece: the document's
    id, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens`` and ``row``, a number that tells rows with equal ids apart. With ``special_tokens=None``,
    strings such as ``<|endoftext|>`` are encoded as the ordinary text that they are.
    """
    with open(vocabulary_path, encoding="ascii") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # 1 MB, a fixed file
    id_type = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * sequence_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value, special_tokens)
        for batch in batches:
            rows, places = [], []
            for block in blocks(batch["text"], ENCODED_BYTES):
                tokens, bounds = encoder.encode(block)
                for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
                    ids = tokens[lo:hi].astype("<u4").tobytes() + end
                    for at in range(0, len(ids), step):
                        piece = ids[at : at + step]
                        rows.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                        places.append(block.first + i)
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            own = batch.select(["doc", "row"]).take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *map(pa.array, numbers.T.copy())],
                ["doc", "row", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return (
        docs.select(
            F.col(doc_id).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            F.col(text).alias("text"),
        )
        .mapInArrow(
            cut,
            f"doc {id_type}, row long, start long, length long, ids_crc32 long, doc_tokens long",
        )
        .withColumnRenamed("doc", doc_id)
    )


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, which must be in descending order.

    As many sequences are opened as the tokens fill; one more whenever a length fits nowhere.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = math.ceil(int(lengths.sum()) / capacity)
    # Sequences by their room, as heaps of (cost, sequence); cheapest[r] is the top of heap r.
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    heaps[capacity] = [(0.0, i) for i in range(opened)]
    cheapest = np.full(capacity + 1, np.inf)
    cheapest[capacity] = 0.0 if opened else np.inf
    for i, length in enumerate(lengths.tolist()):
        room = length + int(cheapest[length:].argmin())
        if not heaps[room]:
            room = capacity
            heaps[room].append((0.0, opened))
            opened += 1
        cost, into = heapq.heappop(heaps[room])
        cheapest[room] = heaps[room][0][0] if heaps[room] else np.inf
        sequence[i], offset[i] = into, capacity - room
        left = room - length
        heapq.heappush(heaps[left], (cost + length + quadratic * length * length, into))
        cheapest[left] = heaps[left][0][0]
    return sequence, offset


def pack(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    quadratic: float = QUADRATIC_COST,
    rests_per_group: int = RESTS_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` and a ``row``.

    A full piece is a sequence of its own. The rests are dealt by hash into groups of about
    ``rests_per_group``, which are packed apart, so each group fits in one task at any size of the
    input. Sequences have no gaps; only their ends are padded. No pieces give no sequences.
    """
    rests = F.col("length") < sequence_tokens
    groups = max(1, math.ceil(pieces.filter(rests).count() / rests_per_group))
    columns = [c for c in pieces.columns if c != "row"]

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row", "start"], ascending=[False, True, True])
        sequence, offset = assign(group["length"].to_numpy(), sequence_tokens, quadratic)
        # Full pieces use even ids; those of the groups are odd.
        own = (sequence * groups + group["group"].to_numpy()) * 2 + 1
        return group[columns].assign(sequence_id=own, offset=offset)

    kept = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes if c != "row")
    packed = (
        pieces.filter(rests)
        .withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(place, f"{kept}, sequence_id long, offset long")
    )
    full = pieces.filter(~rests).select(
        *columns,
        # row numbers hold the partition above 33 bits of position, which leaves bits to spare
        (F.monotonically_increasing_id() * 2).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return full.unionByName(packed)


def default_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
