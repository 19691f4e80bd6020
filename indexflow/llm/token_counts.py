"""Token counts from a tokenizer compiled into a finite-state transducer.

The tokenizer (BPE with marked word ends) is compiled into a deterministic
transducer over the bytes of a word. A state knows every token that may still be
under way, and each transition carries by how much the number of tokens changes,
so counting needs no merging. States are compiled when a text first reaches
them and then shared by all words that lead there.

White space always returns the transducer to its start. So a chunk of text acts
on the state before it only through the piece up to its first white space: its
map is that piece, the tokens counted inside, and the piece after the last white
space. Such maps compose associatively, so the chunks of a long text are counted
in tasks of their own and then combined in order.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.bpe import byte_characters, vocabulary_file
from indexflow.llm.tables import saved, utf8

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SPACE = regex.compile(r"\s")
END = 256  # added to a word's last byte
START = ((0, -1, 0),)
CHUNK_CHARS = 1 << 20
COMPILED, COUNTED = 150_000, 600_000  # states, and words whose count is remembered, per Python worker; beyond it they start anew
LIMIT = 2048


class Transducer:
    """Counts the tokens of a word by walking compiled states."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], i) for i, (a, b) in enumerate(merges)}
        self.edges: dict[int, dict[int, int]] = {0: {}}
        self.token: dict[int, int] = {}
        for text, token in vocab.items():
            last = text.endswith(end)
            symbols = [byte_of[c] for c in (text[: -len(end)] if last else text)]
            symbols[-1] += END * last
            node = 0
            for s in symbols:
                node = self.edges[node].setdefault(s, len(self.edges))
                self.edges.setdefault(node, {})
            self.token[node] = token
        self.sides: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.whole = {t for t in vocab.values() if t not in self.parts}
        for t, (a, b, i) in self.parts.items():  # in the order of merging, so parts come first
            if a in self.whole and b in self.whole and self._border_holds(a, b, i):
                self.whole.add(t)
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.reset()

    def reset(self) -> None:
        self.numbers, self.states, self.steps, self.counted = {START: 0}, [START], {}, {}

    def _side(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one end of a token while it is merged, each with the rank that ends it."""
        if (found := self.sides.get((token, side))) is None:
            found, until, part = [], float("inf"), token
            while True:
                found.append((part, until))
                if part not in self.parts:
                    break
                until = self.parts[part][2]
                part = self.parts[part][side]
            found.reverse()
            self.sides[token, side] = found
        return found

    def _border_holds(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge earlier than ``before`` crosses from one token into the next.

        Both ends grow as merges are applied in order. A merge across happens
        if its rank comes before the symbols beside the border are used up; of
        equal ranks, the leftmost goes first.
        """
        a, b, i, j = self._side(left, 1), self._side(right, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.rank.get((x, y))
            if rank is not None and rank < before and rank < x_until and rank <= y_until:
                return False
            if x_until == y_until == float("inf"):
                return True
            if x_until <= y_until:
                i += 1
                j += x_until == y_until
            else:
                j += 1

    def _fits(self, last: int, token: int) -> bool:
        if token not in self.whole:
            return False
        if last < 0:
            return True
        if (found := self.apart.get((last, token))) is None:
            found = self.apart[last, token] = self._border_holds(last, token)
        return found

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change of the token count.

        An entry is a token that may be under way: its place in the vocabulary
        tree, the token before it, and the tokens up to there, against now. One
        of the tokens that end here fits the one before it; that is the last
        token of the text so far.
        """
        open_, change, last = [], 0, -1
        for node, before, count in self.states[state]:
            if (child := self.edges[node].get(symbol)) is not None:
                open_.append((child, before, count))
                if child in self.token and self._fits(before, self.token[child]):
                    last, change = self.token[child], count + 1
        entries = ((0, last, 0), *((n, b, c - change) for n, b, c in open_ if self.edges[n]))
        number = self.numbers.setdefault(entries, len(self.states))
        if number == len(self.states):
            self.states.append(entries)
        self.steps[state << 9 | symbol] = step = (number, change)
        return step

    def count(self, text: str) -> int:
        """The number of tokens of a text. Special strings in it count as one token each."""
        plain = self.specials.split(text)
        return len(plain) - 1 + sum(map(self._count_plain, plain))

    def _count_plain(self, text: str) -> int:
        if len(self.states) > COMPILED or len(self.counted) > COUNTED:
            self.reset()
        if not text.isascii():  # the tokenizer lowers letters one by one, so a final sigma is none
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        words = WORDS.findall(text.lower())
        for new in set(words).difference(self.counted):
            self.counted[new] = self.count_word(new)
        return sum(map(self.counted.__getitem__, words))

    def count_word(self, word: str) -> int:
        """The number of tokens of one word."""
        symbols = bytearray(word.encode())
        state, total, steps = 0, 0, self.steps
        last = symbols.pop() + END
        for s in (*symbols, last):
            state, change = steps.get(state << 9 | s) or self._compile(state, s)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to a count: ``inside`` is None if it has no white space, and then ``head`` is all of it."""

    head: str
    inside: int | None
    tail: str


def chunk_map(transducer: Transducer, text: str) -> ChunkMap:
    """The map of one chunk, whatever comes before and after it."""
    if (first := SPACE.search(text)) is None:
        return ChunkMap(text, None, "")
    end = next(i for i in range(len(text), 0, -1) if SPACE.match(text, i - 1))
    return ChunkMap(text[: first.start()], transducer.count(text[first.start() : end]), text[end:])


def compose(transducer: Transducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of two chunks in a row. Composition is associative."""
    if a.inside is None:
        return ChunkMap(a.head + b.head, b.inside, b.tail)
    if b.inside is None:
        return ChunkMap(a.head, a.inside, a.tail + b.head)
    return ChunkMap(a.head, a.inside + transducer.count(a.tail + b.head) + b.inside, b.tail)


def count_text(transducer: Transducer, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
    """The number of tokens of a text, from its chunks' maps combined pair by pair."""
    if len(text) <= chunk_chars:
        return transducer.count(text)
    return combined(transducer, [chunk_map(transducer, text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)])


def combined(transducer: Transducer, maps: list[ChunkMap]) -> int:
    """The number of tokens of a text, from the maps of all its chunks in order."""
    while len(maps) > 1:
        maps = [reduce(lambda a, b: compose(transducer, a, b), maps[i : i + 2]) for i in range(0, len(maps), 2)]
    return transducer.count(maps[0].head) + (maps[0].inside or 0) + transducer.count(maps[0].tail)


def token_count(text: Column, content: str) -> Column:
    """Tokens of a text column (null: none); ``content`` is the tokenizer file's."""

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(content)
        for texts in batches:
            yield pa.array([count_text(transducer, t.decode()) for t in utf8(texts)], pa.int64())

    return run(text)


def _count_chunks(texts: DataFrame, content: str, chunk_chars: int) -> DataFrame:
    """Columns ``row``, ``n_tokens`` for long texts, whose chunks are dealt out to all tasks."""

    @F.arrow_udf("head string, inside long, tail string")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(content)
        for chunks in batches:
            columns = zip(*(chunk_map(transducer, t.decode()) for t in utf8(chunks)), strict=True) if len(chunks) else ([], [], [])
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()), strict=True)], names=ChunkMap._fields)

    @F.arrow_udf("long")
    def combine(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(content)
        for lists in batches:
            yield pa.array([combined(transducer, [ChunkMap(*(m[f] for f in ChunkMap._fields)) for m in maps]) for maps in lists.to_pylist()], pa.int64())

    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars).cast("int"))
    chunks = F.transform(starts, lambda i: F.substring(F.col("text"), i * chunk_chars + 1, F.lit(chunk_chars)))
    dealt = texts.select("row", F.posexplode(chunks).alias("no", "chunk")).repartition("row", "no")
    maps = saved(dealt.select("row", "no", measure("chunk").alias("map")), "tokens-chunks").select("row", F.struct("no", "map.*").alias("map"))
    return maps.groupBy("row").agg(F.sort_array(F.collect_list("map")).alias("maps")).select("row", combine("maps").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = LIMIT,
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document with its length in bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    Whole texts are counted; null and empty texts have no tokens. Rows are
    independent, so repeated rows and null ids come back as they are. Only the
    id and the text are read.

    Columns: the id, ``n_bytes``, ``n_tokens``, ``over_limit``.
    """
    content, size = vocabulary_file(tokenizer), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    long = saved(source.where(is_long).withColumn("row", F.monotonically_increasing_id()), "tokens-long-texts")
    counts = source.where(~is_long).select("id", size, token_count(F.col("text"), content).alias("n_tokens"))
    if not long.isEmpty():
        counts = counts.union(long.select("id", size, "row").join(_count_chunks(long, content, chunk_chars), "row").select("id", "n_bytes", "n_tokens"))
    return counts.withColumnRenamed("id", id_col).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with the word vocabulary in the folder ``TOKENIZER_DIR``."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
