"""Byte-level BPE: texts to token ids and back.

A text is split into words; the words not seen before are encoded together.
Their symbols lie in one flat array. Each round looks up every neighbouring
pair by binary search among the sorted keys of the merge table, finds the
lowest rank in each word and merges it there, until no word has a known pair.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 250_000  # per Python worker; beyond it the cache starts anew
CHARS_TOGETHER = 1 << 21  # texts whose new words are merged together


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


def vocabulary_file(path: str) -> str:
    """The content of a tokenizer file, read once by the driver; a few MB, whatever the data."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class ByteBpe:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        chars = byte_characters()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.words = regex.compile(WORDS)
        self.first = np.array([vocab[c] for c in chars])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.known: dict[str, bytes] = {}  # ids of each word seen, as 32-bit numbers

    def _ranks_at(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each position; the table's length where none is known."""
        none = len(self.ranks)
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, pair), none - 1)
        known = (self.keys[found] == pair) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.ranks[found], none)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as 32-bit numbers, all words merged side by side."""
        out = [b""] * len(words)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        none = len(self.ranks)
        rank = self._ranks_at(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            ended = lowest == none
            done = np.repeat(ended, lengths)
            final, at = symbols[done].astype(np.int32).tobytes(), 0
            for word, n in zip(owner[starts[ended]].tolist(), lengths[ended].tolist(), strict=True):
                out[word] = final[at : at + 4 * n]
                at += 4 * n
            hit = (rank == np.repeat(lowest, lengths)) & ~done
            # Of overlapping hits, as in a run of one symbol, every second one merges, from the left.
            position = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), position, 0))
            hit &= (position - run) % 2 == 0
            symbols[hit] = self.merged[rank[hit]]
            keep = ~(np.append(False, hit[:-1]) | done)
            symbols, owner, rank, hit = symbols[keep], owner[keep], rank[keep], hit[keep]
            changed = np.flatnonzero(hit | np.append(hit[1:], False))
            rank[changed] = self._ranks_at(symbols, owner, changed)
        return out

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text. Special strings inside a text become their own token."""
        at = 0
        while at < len(texts):
            size, start = 0, at
            while at < len(texts) and (at == start or size + len(texts[at]) <= CHARS_TOGETHER):
                size, at = size + len(texts[at]), at + 1
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            self.known.update((s, i.to_bytes(4, "little")) for s, i in self.specials.items())
            split = [self._words(t) for t in texts[start:at]]
            new = list(set().union(*split).difference(self.known))
            self.known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
            for words in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")

    def _words(self, text: str) -> list[str]:
        """The words of a text, special strings among them."""
        if not self.special_split or not self.special_split.search(text):
            return self.words.findall(text)
        parts = self.special_split.split(text)
        return list(chain.from_iterable([p] if i % 2 else self.words.findall(p) for i, p in enumerate(parts)))


def token_bytes(content: str) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    spec, byte_of = json.loads(content), {c: b for b, c in enumerate(byte_characters())}
    plain = {i: bytes(map(byte_of.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
    return plain | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def encoded(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    """The token ids of a batch of texts; null counts as empty."""
    ids = list(bpe.encode([t or "" for t in texts.to_pylist()]))
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def decoded(known: dict[int, bytes], rows: pa.Array) -> pa.Array:
    """The texts of a batch of token ids, with the bytes of each token given."""
    text = lambda row: b"".join([known.get(i, b"") for i in row.values.to_numpy(zero_copy_only=False).tolist()])
    return pa.array((text(r).decode(errors="replace") if r.is_valid else None for r in rows), pa.string())


def encode(text: Column, content: str) -> Column:
    """Token ids of a text column (null: empty) as ``array<int>``; ``content`` is the tokenizer file's."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(content)
        for texts in batches:
            yield encoded(bpe, texts)

    return run(text)


def decode(ids: Column, content: str) -> Column:
    """The text of a token id column; bytes that form no character become U+FFFD, unknown ids stand for
    nothing, null stays null."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = token_bytes(content)
        for rows in batches:
            yield decoded(known, rows)

    return run(ids)


def round_trip(text: Column, content: str) -> Column:
    """``ids`` as :func:`encode` gives them and ``decoded`` as :func:`decode` does, in one Python worker per task."""

    @F.arrow_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe, known = ByteBpe(content), token_bytes(content)
        for texts in batches:
            ids = encoded(bpe, texts)
            yield pa.StructArray.from_arrays([ids, decoded(known, ids)], names=["ids", "decoded"])

    return run(text)


def token_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: one row per document with both digests.

    Null texts count as empty and have no tokens. Rows are independent, so
    repeated rows and null ids come back as they are. Only the id and the text
    are read.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    content = vocabulary_file(tokenizer)
    both = docs.select(F.col(id_col).alias("id"), round_trip(F.col(text_col), content).alias("both"))
    return both.select("id", "both.*").select(
        F.col("id").alias(id_col), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
