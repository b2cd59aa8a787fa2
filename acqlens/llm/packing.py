"""Pack tokenized documents into fixed-length training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows.  What is
left is packed longest first, each piece into the open sequence that it fills
most tightly.  Pieces are dealt into groups by a hash of their document, and
every group is packed on its own, so the work spreads over the cluster; each
group has some megabytes of text and leaves only a few sequences partly filled.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

#: Pieces of words whose ids a Python worker remembers (about 150 bytes each), and bytes of text that it encodes at a time.
REMEMBERED_PIECES, TEXT_BYTES = 200_000, 8_000_000


class WordEncoder:
    """Token ids of whole texts, looked up piece by piece.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in a row.  Many tokenizers also ignore case and never join letters with digits or
    signs.  With these, words of western languages are cut into pieces that far fewer words share, and
    the tokenizer's model encodes a piece directly.  Pieces that several words of a run share are
    remembered; the rest, which large corpora never stop adding to, are encoded anew where they return.
    """

    MARK = "\x01"  # a character that is a token of its own between spaces
    #: Visible ASCII and accented letters.  Apostrophes are left out, since tokenizers split contractions in their own ways.
    PLAIN = "^[!-&(-~À-ÿ]+$"
    PIECE = "[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+"
    #: A text that shows whether a tokenizer works by such pieces.
    PROBE = "Plain wordings, (A-1b) x2Y10... snake_Case a.b@c.org/?d=%20&e #!$*+:;<=>[]^`{|}~\\\" 3×ÀÉßñÿ÷"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.ids(self.MARK)
        self.known: dict[str, bytes] = {}
        # Models see each byte of an accented letter as a character of its own.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_bytes(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.by_piece = True
        if self.encode(pa.array([self.PROBE])) != [np.array(self.ids(self.PROBE), "<u4").tobytes()]:
            self.by_piece, self.known = False, {}

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def cut(self, words: pa.Array) -> pa.ListArray:
        """The pieces of each word; a word that is not plain stays whole."""
        if self.by_piece:
            plain = pc.and_not(pc.match_substring_regex(words, self.PLAIN), pc.match_substring(words, "<|"))
            words = pc.if_else(plain, pc.replace_substring_regex(pc.utf8_lower(words), self.PIECE, r"\0 "), words)
        return pc.split_pattern(words, " ")

    def learn(self, pieces: list[str]) -> dict[str, bytes]:
        is_plain = re.compile(self.PLAIN).match
        plain = [p for p in pieces if is_plain(p) and "<|" not in p] if self.by_piece else []
        tokenize = self.tokenizer.model.tokenize
        out = {p: array("I", [t.id for t in tokenize(p.translate(self.letters))]).tobytes() for p in plain}
        others = [p for p in pieces if p not in out]
        alone = [p for p in others if self.MARK in p or "<|" in p]
        out |= {p: np.array(self.ids(p), "<u4").tobytes() for p in alone}
        others = [p for p in others if p not in out]
        for i in range(0, len(others), 1000):
            some = others[i : i + 1000]
            ids = np.array(self.ids(f" {self.MARK} ".join(some)), "<u4")
            ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            data, start = ids.tobytes(), 0
            for p, end in zip(some, ends, strict=True):
                out[p] = data[4 * start : 4 * end]
                start = end + 1
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        words = pc.ascii_split_whitespace(texts)
        word = words.flatten().dictionary_encode()
        pieces = self.cut(word.dictionary)
        piece = pieces.flatten().dictionary_encode()
        distinct = piece.dictionary.to_pylist()
        ids = list(map(self.known.get, distinct))
        new = self.learn([p for p, known in zip(distinct, ids) if known is None])
        if new and len(self.known) < REMEMBERED_PIECES:
            shared = np.flatnonzero(np.bincount(piece.indices.to_numpy(), minlength=len(distinct)) > 1).tolist()
            again = [distinct[i] for i in shared if ids[i] is None]
            self.known |= {p: new[p] for p in again[: REMEMBERED_PIECES - len(self.known)]}
        ids = pa.array([new[p] if known is None else known for p, known in zip(distinct, ids)], pa.large_binary())
        return _joined(_joined(ids.take(piece.indices), pieces).take(word.indices), words).to_pylist()


def _joined(parts: pa.LargeBinaryArray, lists: pa.ListArray) -> pa.LargeBinaryArray:
    """The parts of each list in a row, where ``parts`` stand for the lists' items in order."""
    _, ends, data = parts.buffers()
    ends = np.frombuffer(ends, np.int64)[lists.offsets.to_numpy()] if len(parts) else np.zeros(len(lists) + 1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _in_runs(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``TEXT_BYTES``, or of one text that is longer."""
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TEXT_BYTES
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        yield texts.slice(start, end - start)


def best_fit_decreasing(lengths: np.ndarray, window: int, again: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must be in descending order.

    ``again`` marks pieces that are copies of the one before.  Copies never share a
    sequence: one that took a copy takes nothing else until all copies are placed.

    A segment tree over remaining capacities holds which of them any open
    sequence has, so the tightest fit is found in log(window) steps.
    """
    leaves = 1 << window.bit_length()
    tree = bytearray(2 * leaves)
    waiting: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    last_copy = np.append(~again[1:], True) if again is not None and len(again) else np.ones(len(lengths), bool)
    taken: list[tuple[int, int]] = []
    for i, length in enumerate(lengths.tolist()):
        # Smallest remaining capacity >= length: climb until a right neighbour has one, then descend to its leftmost.
        node = leaves + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            into = waiting[room].pop()
            if not waiting[room]:
                while node and not (node < leaves and (tree[2 * node] or tree[2 * node + 1])):
                    tree[node] = 0
                    node >>= 1
        else:
            room, into = window, opened
            opened += 1
        sequence[i], offset[i] = into, window - room
        taken.append((room - length, into))
        if not last_copy[i]:
            continue
        for left, into in taken:
            if left:
                waiting[left].append(into)
                node = leaves + left
                while node and not tree[node]:
                    tree[node] = 1
                    node >>= 1
        taken.clear()
    return sequence, offset


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document, with its end token."""

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.string()).fill_null("")
            done = 0
            for run in _in_runs(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[done:], encoder.encode(run)):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        part = ids[at : at + 4 * window]
                        rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, part if keep_ids else None))
                done += len(run)
                columns = list(zip(*rows)) or [()] * 6
                types = [pa.int64()] * 5 + [pa.binary()]
                names = [f.split()[0] for f in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(cut_up, PIECES)


def pack(
    docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, group_bytes: int = 2**24, keep_ids: bool = True
) -> DataFrame:
    """Where each piece of each document lies in which training sequence.

    Returns doc_id, start (its document's tokens before it), length,
    ids_crc32, doc_tokens, ids (little-endian 32-bit token ids; NULL unless
    ``keep_ids``), sequence_id and offset.  NULL and empty texts are a lone end token.
    Rows that repeat an id are packed as documents of their own, and equal ones never share a
    sequence.  A group has about ``group_bytes`` of text.  An empty table gives no rows.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 100  # and a row's other columns
    groups = -(-(docs.agg(F.sum(row_bytes)).first()[0] or 0) // group_bytes) or 1
    pieces = token_pieces(docs, tokenizer, window, end_id, keep_ids)
    # A document's crc takes part in the hash, so rows that share an id spread too.
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("long"))

    def arrange(table: pa.Table) -> pa.Table:
        document = ["doc_id", "start", "ids_crc32"]
        table = table.sort_by([("length", "descending"), *((c, "ascending") for c in document)])
        keys = np.stack([table[c].fill_null(-1).to_numpy() for c in ["length", *document]])
        again = np.append(False, (keys[:, 1:] == keys[:, :-1]).all(0))
        sequence, offset = best_fit_decreasing(keys[0], window, again)
        ids = (table["part"].to_numpy() << 32) + sequence
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    return pieces.groupBy("part").applyInArrow(arrange, f"{PIECES}, sequence_id long, offset long")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Placement of every document in sequences of 4096 tokens; the tokenizer lies in the folder TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer, keep_ids=False).drop("ids")
