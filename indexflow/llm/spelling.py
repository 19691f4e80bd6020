"""Spelling variants: words one letter apart, found in a trie over letter counts.

A word is described by how many letters it has in each of several groups. One
inserted letter adds one to a group; one replaced letter moves one between two
groups, or leaves the counts alone. So the search walks a trie of these counts
with a budget of one surplus and one deficit. Each pair is found from one side
only: that from which the first difference is a surplus. The words at a leaf are
then compared letter by letter. The first levels of the trie spread the words
over tasks, and the more words there are, the more levels do.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexflow.llm.tables import saved

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
GROUPS = 13  # a letter's group is its code point modulo this
BLOCK = 20_000  # words that one task compares with as many others, at most
PAIRS = 1 << 22  # letters compared at once
FOUND = "word string, near long, best_n long, best string"


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and all other letters as they are."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters in every text, A-Z in lower case: columns ``id`` and ``word``."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).select("id", lower_ascii(F.col("word")).alias("word"))


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in one array, and where each word starts (and the last one ends)."""
    texts = words.to_pylist()
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), starts


def letter_counts(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many letters each word has in each group."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    cells = np.bincount(rows * GROUPS + codes % GROUPS, minlength=(len(starts) - 1) * GROUPS)
    return cells.reshape(-1, GROUPS)


def shard_keys(words: pa.Array, levels: int) -> pa.StructArray:
    """The shard of each word, and the shards in which a search that starts with a surplus can end.

    A shard is named by a weighted sum of the first ``levels`` counts. Two shards
    of one name would only be searched together.
    """
    weights = np.array([pow(6_364_136_223_846_793_005, i + 1, 1 << 63) for i in range(levels)], np.int64)
    counts = letter_counts(*_codes(words))[:, :levels]
    own = counts @ weights
    steps = [(own, np.ones(len(own), bool))]
    for more in range(levels):
        steps.append((own + weights[more], np.ones(len(own), bool)))
        steps += [(own + weights[more] - weights[less], counts[:, less] > 0) for less in range(more + 1, levels)]
    keys, possible = (np.stack(column, axis=1) for column in zip(*steps, strict=True))
    offsets = np.concatenate([[0], np.cumsum(possible.sum(1))]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(own), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[possible]))], names=["own", "visits"])


def one_apart(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which rows of ``asked`` and ``held`` (letters of equally long words each) are one letter apart.

    The held words are as long as the asked ones, or one letter longer.
    """
    width = asked.shape[1]
    front = asked[:, None] == held[None, :, :width]
    if held.shape[1] == width:
        return front.sum(2) == width - 1
    back = asked[:, None] == held[None, :, 1:]
    return np.logical_and.accumulate(front, 2).sum(2) + np.logical_and.accumulate(back[:, :, ::-1], 2).sum(2) >= width


def search(asked: np.ndarray, held: np.ndarray):
    """Walk the trie of the ``held`` counts: yields held rows (in order) and asked rows that meet at a leaf.

    Both are letter counts, those held in lexicographic order. With each asked
    row goes what it has spent: nothing, a surplus, or a surplus and a deficit.
    """
    stack = [(0, 0, len(held), np.arange(len(asked)), np.zeros(len(asked), np.int8))]
    while stack:
        level, low, high, rows, spent = stack.pop()
        if level == GROUPS:
            yield low, high, rows, spent
            continue
        column, have = held[low:high, level], asked[rows, level]
        cuts = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), high - low]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            change = column[start] - have
            surplus, deficit = (change == 1) & (spent == 0), (change == -1) & (spent == 1)
            alive = (change == 0) | surplus | deficit
            if alive.any():
                stack.append((level + 1, low + start, low + stop, rows[alive], (spent + surplus + deficit)[alive].astype(np.int8)))


def near_words(block: pa.Table) -> pa.Table:
    """Per word of a block: how many near words it has there, and the most frequent of them."""
    # The order of preference for a form: the most frequent word, of equals the first.
    words = block.select(["word", "n"]).group_by("word").aggregate([("n", "max")]).sort_by([("n_max", "descending"), ("word", "ascending")])
    texts, n = words["word"].combine_chunks(), words["n_max"].to_numpy()
    codes, starts = _codes(texts)
    counts, lengths = letter_counts(codes, starts), np.diff(starts)
    places = {t: i for i, t in enumerate(texts.to_pylist())}
    asks = block["asks"].to_numpy(zero_copy_only=False)
    place = np.array([places[t] for t in block["word"].to_pylist()], np.int64)
    asked, held = place[asks], place[~asks]
    held = held[np.lexsort(counts[held].T[::-1])]
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    letters = lambda of: codes[starts[of][:, None] + np.arange(lengths[of[0]])]
    for low, high, rows, spent in search(counts[asked], counts[held]):
        there = held[low:high]
        for cost in (0, 1, 2):  # a letter replaced within its group, inserted, replaced by one of another group
            mine = asked[rows[spent == cost]]
            step = max(1, PAIRS // (len(there) * int(lengths[there[0]]) or 1))
            for at in range(0, len(mine), step):
                some = mine[at : at + step]
                linked = one_apart(letters(some), letters(there))
                if not cost:  # words of equal counts meet from both sides
                    linked &= some[:, None] < there
                a, b = np.nonzero(linked)
                a, b = some[a], there[b]
                for x, y in ((a, b), (b, a)):
                    np.add.at(near, x, 1)
                    np.minimum.at(best, x, y)
    found = np.flatnonzero(near)
    return pa.table({"word": texts.take(found), "near": near[found], "best_n": n[best[found]], "best": texts.take(best[found])})


def _last_forms(forms: DataFrame) -> DataFrame:
    """From each word with a form, the form at the end of the chain: every round follows twice as many steps."""
    while True:
        following = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(forms.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if stepped.where("moved").isEmpty():
            return stepped.drop("moved")
        forms = stepped.drop("moved")


def spelling_variants(words: DataFrame, word_col: str = "word", min_letters: int = 6, min_count: int = 5, ratio: int = 5,
                      block: int = BLOCK) -> DataFrame:
    """One row per distinct word with its usual spelling, from one row per occurrence.

    Words of at least ``min_letters`` code points that occur ``min_count`` times
    count. Two are near when one inserted, deleted or replaced code point tells them apart.
    A word's form is its most frequent near word (of equals the first in code-point
    order) if that is at least ``ratio`` times as frequent. Null words are left out.

    Columns: ``word``, ``form`` (or null), ``root`` (the last form of the chain,
    the word itself without one), ``n``, ``n_near``, ``form_n``.
    """
    counts = words.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    counts = saved(counts.where((F.length("word") >= max(1, min_letters)) & (F.col("n") >= min_count)), "spelling-words")
    levels = min(GROUPS, math.ceil(math.log2(max(1, counts.count() / block))))

    @F.arrow_udf("own long, visits array<long>")
    def place(words: pa.Array) -> pa.Array:
        return shard_keys(words, levels)

    placed = saved(counts.withColumn("p", place("word")).select("word", "n", "p.*"), "spelling-placed")
    held = placed.select(F.col("own").alias("shard"), "word", "n", F.lit(False).alias("asks"))
    asked = placed.select(F.explode("visits").alias("shard"), "word", "n", F.lit(True).alias("asks"))
    both = held.union(asked.join(held.select("shard").distinct(), "shard", "left_semi"))
    parts = lambda asks: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("asks") == asks) / block)).cast("int")
    sizes = saved(both.groupBy("shard").agg(parts(False).alias("h"), parts(True).alias("a")), "spelling-shards")
    # Every block of asking words meets every block of held words of its shard.
    own = F.pmod(F.xxhash64("word"), F.when(F.col("asks"), F.col("a")).otherwise(F.col("h"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("h")).otherwise(F.col("a")) - 1))
    blocks = both.join(sizes, "shard").withColumn("own", own).withColumn("other", others)
    keys = ["shard", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("i"),
            F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("j")]
    found = blocks.groupBy(*keys).applyInArrow(lambda t: near_words(t), FOUND)
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), F.col("best").alias("form"))).alias("best")
    near = saved(found.groupBy("word").agg(F.sum("near").alias("n_near"), best), "spelling-near")
    joined = counts.join(near, "word", "left")
    often = -F.col("best.rank") >= ratio * F.col("n")
    formed = saved(joined.select("word", F.when(often, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(often, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    roots = _last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
