"""Alignment of two tokenizers: which of their tokens cover the same text, counted over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, a group ends; all tokens of one side in a group are linked to all of the
other side.  A pair of token ids is as strong as the number of documents that
hold it linked.

Pairs are counted with an inverted index.  Documents come in blocks, and for
every pair a block has compressed bitmaps over its documents: plane k marks the
documents in which the pair is linked so often that bit k of the number is set.
The planes merged with OR and counted give the documents, each plane counted
and weighed by 2^k gives the links.  Blocks hold different documents, so their
counts add up.  To score the documents, the same bitmaps hand each pair's count
back to the documents they mark.  No pair has more than one row per block,
however common it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrays import flat_bytes, pieces

BLOCK_DOCS = 4096
BLOCK_CHARS = 16 << 20
# Texts of a block are tokenized and linked in parts, which keeps the arrays small.
PART_CHARS = 1 << 19
# Ids of both tokenizers and a document's place in its block share one 64-bit key.
_ID_BITS, _SLOT_BITS = 24, 12

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The index: rows about documents have a ``slot``, rows about pairs (postings) have ids ``a`` and ``b``.
INDEX = pa.schema([
    ("block", pa.int64()),
    ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("pair_docs", pa.int64()), ("pair_links", pa.int64()),
    ("places", pa.binary()), ("bits", pa.binary())])
_INDEX_DDL = ("block long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "a int, b int, pair_docs long, pair_links long, places binary, bits binary")


class Tokenizers:
    """A byte-level BPE (rank file) and a sentencepiece model, sent to the tasks as the bytes of their files."""

    def __init__(self, folder: str | None = None, ranks: str = "byte_bpe_50k.tiktoken", pieces: str = "piece_bpe_32k.model"):
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, ranks), "rb") as a, open(os.path.join(folder, pieces), "rb") as b:
            self.files = a.read(), b.read()

    def __reduce__(self):
        return _from_files, self.files

    @cached_property
    def a(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.files[0].splitlines())}
        return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def a_lengths(self) -> np.ndarray:
        return np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])

    @cached_property
    def b_bytes(self) -> list[bytes]:
        """Each piece as the bytes that it stands for; control pieces stand for none."""
        b = self.b
        return [b"" if b.is_control(i) else bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]

    @cached_property
    def digits(self) -> np.ndarray:
        """Every id of either side in decimal, filled up with blanks on the left."""
        most = max(self.a.n_vocab, self.b.get_piece_size())
        width = len(str(most))
        return np.frombuffer("".join(f"{i:>{width}}" for i in range(most)).encode(), np.uint8).reshape(most, width)

    @cached_property
    def b_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.b_bytes])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for a space and the text; none where the bytes of the pieces are not exactly those.

        A byte-level vocabulary cuts any text into its own bytes.
        """
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            wanted = b" " + text.encode()
            a = self.a.encode_ordinary(" " + text) if text else []
            same = text and wanted == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((np.array(a if same else [], np.int64), np.array(b if same else [], np.int64)))
        return found


def _from_files(*files: bytes) -> Tokenizers:
    made = Tokenizers.__new__(Tokenizers)
    made.files = files
    return made


def _per_group(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, in order of the group: groups, ids, and how often each occurs."""
    keys, times = np.unique(group << _ID_BITS | ids, return_counts=True)
    return keys >> _ID_BITS, keys & ((1 << _ID_BITS) - 1), times


def links(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray):
    """Linked id pairs within each group: groups, a ids, b ids and the number of links between them.

    The groups are numbered from 0 and each has tokens on both sides.  Work and
    memory follow the number of distinct ids, not of tokens.
    """
    group_a, a, times_a = _per_group(group_a, a)
    group_b, b, times_b = _per_group(group_b, b)
    partners = np.bincount(group_b)
    first = np.cumsum(partners) - partners
    repeat = partners[group_a]
    from_a = np.repeat(np.arange(len(a)), repeat)
    from_b = np.arange(len(from_a)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + first[group_a[from_a]]
    return group_a[from_a], a[from_a], b[from_b], times_a[from_a] * times_b[from_b]


def bitmaps(row: np.ndarray, slot: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compressed planes: the non-zero bytes of all rows as (row, place, bits), sorted.

    ``place`` is 64 times the byte's index in the bitmap plus its plane.
    """
    keys, bits = [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        marked = (times >> plane) & 1 == 1
        keys.append(row[marked] << 16 | (slot[marked] >> 3) << 6 | plane)
        bits.append(1 << (slot[marked] & 7))
    if not keys:
        return row, row, row
    keys, bits = np.concatenate(keys), np.concatenate(bits)
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    return keys >> 16, keys & 0xFFFF, np.bitwise_or.reduceat(bits[order], first)


def popcounts(row: np.ndarray, place: np.ndarray, bits: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (planes merged with OR) and links (planes weighed by their value) of each of ``rows`` rows."""
    _, first = np.unique(row << 10 | place >> 6, return_index=True)
    docs, n_links = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    if len(first):
        np.add.at(docs, row[first], np.bitwise_count(np.bitwise_or.reduceat(bits, first)).astype(np.int64))
        np.add.at(n_links, row, np.bitwise_count(bits).astype(np.int64) << (place & 63))
    return docs, n_links


def _group_texts(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
                 digits: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` and the end of each group in that text.

    ``n_a`` and ``n_b`` are the numbers of tokens in each group.
    """
    # A group's tokens of the first side come before those of the second.
    at_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
    at_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
    ends = np.cumsum(n_a + n_b)
    table = np.empty((len(a) + len(b), digits.shape[1] + 1), np.uint8)
    table[at_a, :-1], table[at_b, :-1] = digits[a], digits[b]
    table[:, -1] = ord(",")
    table[ends - n_b - 1, -1], table[ends - 1, -1] = ord("|"), ord(";")
    shown = table != ord(" ")
    return table[shown].tobytes(), np.cumsum(shown.sum(1))[ends - 1]


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each key's values."""
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(values[order], first) if len(first) else values


def align_texts(texts: list[str], tools: Tokenizers) -> tuple[dict, np.ndarray, np.ndarray]:
    """Token and link figures of each text; which pairs each text links, as keys of ids and the text's place; how often."""
    tokens = tools.encode(texts)
    n_a, n_b = np.array([len(a) for a, _ in tokens], np.int64), np.array([len(b) for _, b in tokens], np.int64)
    a, b = np.concatenate([a for a, _ in tokens]), np.concatenate([b for _, b in tokens])
    # The texts one after another: the end of a text is the end of a group as well.
    end_a, end_b = np.cumsum(tools.a_lengths[a]), np.cumsum(tools.b_lengths[b])
    ends = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
    text_of_group = np.repeat(np.arange(len(texts)), n_a)[np.searchsorted(end_a, ends)]
    n_groups = np.bincount(text_of_group, minlength=len(texts))
    in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, text_of_group, in_a * in_b)

    written, group_ends = _group_texts(a, b, group_a, group_b, in_a, in_b, tools.digits)
    bounds = np.concatenate([[0], group_ends])[np.concatenate([[0], np.cumsum(n_groups)])]
    # Without the separator after a text's last group.
    shas = [hashlib.sha256(written[bounds[i]:bounds[i + 1] - 1]).hexdigest() if n_groups[i] else "" for i in range(len(texts))]
    group, id_a, id_b, times = links(group_a, a, group_b, b)
    keys, times = _summed((id_a << _ID_BITS | id_b) << _SLOT_BITS | text_of_group[group], times)
    return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": np.array(shas, object)}, keys, times


def align_block(doc_ids: list, texts: list[str | None], tools: Tokenizers) -> tuple[dict, dict]:
    """The index columns of a block's documents and those of the pairs linked in it."""
    texts = [text or "" for text in texts]
    parts = []
    for first, last in pieces(np.concatenate([[0], np.cumsum([len(text) for text in texts])]), PART_CHARS):
        found, keys, times = align_texts(texts[first:last], tools)
        parts.append((found, keys + first, times))
    keys, times = _summed(np.concatenate([keys for _, keys, _ in parts]), np.concatenate([times for *_, times in parts]))
    pair, row = np.unique(keys >> _SLOT_BITS, return_inverse=True)
    row, place, bits = bitmaps(row, keys & ((1 << _SLOT_BITS) - 1), times)
    pair_docs, pair_links = popcounts(row, place, bits, len(pair))
    return (
        {"slot": list(range(len(texts))), "doc_id": doc_ids,
         **{name: np.concatenate([found[name] for found, *_ in parts]) for name in parts[0][0]}},
        {"a": pair >> _ID_BITS, "b": pair & ((1 << _ID_BITS) - 1), "pair_docs": pair_docs, "pair_links": pair_links,
         "places": _binaries(place.astype(np.uint16), row, len(pair)), "bits": _binaries(bits.astype(np.uint8), row, len(pair))})


def _binaries(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """One binary value per row from the values of all rows, in order."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def _index_rows(columns: dict, block: int) -> list[pa.RecordBatch]:
    rows = len(next(iter(columns.values())))
    own = {**columns, "block": np.full(rows, block)}
    return pa.table([pa.array(own[f.name], f.type) if f.name in own else pa.nulls(rows, f.type) for f in INDEX],
                    schema=INDEX).to_batches()


def index_documents(docs: DataFrame, tools: Tokenizers, folder: str) -> DataFrame:
    """Tokenize every ``text`` of ``docs`` once, write the index to the new folder ``folder`` and return it.

    Null and empty texts have no tokens, nor has a text that a tokenizer does
    not give back byte for byte.  Repeated rows are documents of their own.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            sizes = np.concatenate([[0], np.cumsum([len(text or "") for text in texts], dtype=np.int64)])
            for first, last in pieces(sizes, BLOCK_CHARS):
                for start in range(first, last, BLOCK_DOCS):
                    end = min(last, start + BLOCK_DOCS)
                    for columns in align_block(doc_ids[start:end], texts[start:end], tools):
                        yield from _index_rows(columns, block)
                    block += 1

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, _INDEX_DDL).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, n_docs, n_links``: in how many documents each pair of ids is linked, and how often."""
    return index.where(F.col("a").isNotNull()).groupBy("a", "b") \
        .agg(F.sum("pair_docs").alias("n_docs"), F.sum("pair_links").alias("n_links"))


def _scores(postings: pa.Table) -> pa.Table:
    """Hand the counts of a block's pairs back to its documents."""
    postings = postings.combine_chunks()
    places, bounds = flat_bytes(postings["places"].chunk(0))
    bits, _ = flat_bytes(postings["bits"].chunk(0))
    place = places.view(np.uint16).astype(np.int64)
    row = np.repeat(np.arange(len(postings)), np.diff(bounds) // 2)
    times = np.int64(1) << (place & 63)
    count, best = postings["n_docs"].to_numpy()[row] * times, postings["is_best"].to_numpy()[row] * times
    sums, n_best = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
    for bit in range(8):
        marked = bits >> bit & 1 == 1
        slot = (place[marked] >> 6 << 3) + bit
        np.add.at(sums, slot, count[marked])
        np.add.at(n_best, slot, best[marked])
    slots = np.flatnonzero(sums)
    return pa.table({"block": np.full(len(slots), postings["block"][0].as_py()), "slot": slots.astype(np.int32),
                     "n_best": n_best[slots], "count_sum": sums[slots]})


def document_scores(index: DataFrame) -> DataFrame:
    """Every document's row of the index with ``count_sum`` and ``n_best``.

    ``count_sum`` adds up, over the document's links, in how many documents of
    the corpus the pair is linked; ``n_best`` counts the links whose pair has
    the highest such number among all pairs of its first id, ties included.
    """
    counts = pair_counts(index)
    best = counts.groupBy("a").agg(F.max("n_docs").alias("_most"))  # one row per id of the first vocabulary at most
    counts = counts.join(F.broadcast(best), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("_most")).cast("long").alias("is_best"))
    postings = index.where(F.col("a").isNotNull()).select("block", "a", "b", "places", "bits").join(counts, ["a", "b"])
    scores = postings.groupBy("block").applyInArrow(_scores, "block long, slot int, n_best long, count_sum long")
    found = index.where(F.col("slot").isNotNull()).select("block", "slot", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return found.join(scores, ["block", "slot"], "left").drop("block", "slot").fillna(0, ["n_best", "count_sum"])
