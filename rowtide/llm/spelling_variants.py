"""Groups of spelling variants: words of a corpus that differ by one letter, found through Bloom filters.

1. Tasks count their words and send one row per word, so frequent words do not
   gather anywhere.  Words of enough letters and occurrences form the vocabulary.
2. The vocabulary goes into blocked Bloom filters, one per word length, which are
   sent to every task.  A block is one 64-bit number, so a probe reads one number.
3. Each word's neighbourhood is generated as hashes: every letter left out, and every
   letter replaced by a later one of the alphabet.  That covers each pair of
   neighbours once, since an inserted letter is one left out seen from the other side.
   Only edits that the filters know become text and are shuffled.
4. A join with the vocabulary removes the filters' false positives.

The filters have a fixed largest size.  A vocabulary that outgrows it makes more
false positives, which the join removes, and loses nothing.

A word's *form* is its most frequent neighbour, if that is several times as
frequent; its *root* is where the forms lead.

Some runs of letters lose one of theirs before counting: those that a checksum of the
document's id and the run picks.  This plants misspellings at a known rate.

Defined results: null and empty texts have no words; a null ``doc_id`` counts as an
empty one in the checksum; rows that repeat a document count each; an empty table
gives an empty result; other columns do not matter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import mix
from rowtide.session import materialize, spread

LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is at least so many times as frequent as the word.
FORM_RATIO = 5
#: One run of letters in so many loses a letter.
TYPO_RATE = 199
#: Words that share a block of a filter on average, and bits that a word sets there.
BLOCK_WORDS, WORD_BITS = 3, 5
#: All filters together have at most so many blocks (64 MB).
MOST_BLOCKS = 1 << 23
#: Words of more letters share one filter.
LONGEST_SHARD = 40
#: Words that a task counts before it sends them on, and letters that are probed at once.
TASK_WORDS, PROBE_LETTERS = 1 << 19, 1 << 17

_LETTERS = re.compile(r"[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
_VALUES = np.random.Generator(np.random.PCG64(47)).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, typo_rate: int = TYPO_RATE) -> DataFrame:
    """Occurrences of every word of enough letters: word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                runs = _LETTERS.findall((text.as_py() or "").encode().lower().decode())  # bytes lower-case only A-Z
                seen.update(runs)
                start = zlib.crc32(f"{'' if name is None else name}:".encode())
                for word in set(runs):
                    if (h := zlib.crc32(word.encode(), start)) % typo_rate == 0:
                        n, at = runs.count(word), h % len(word)
                        seen[word] -= n
                        seen[word[:at] + word[at + 1:]] += n
                if len(seen) > TASK_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """The letters of several words as one array, and the hash of each word."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.sizes)
        self.owner = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.letters)) - (self.ends - self.sizes)[self.owner]
        longest = int(self.sizes.max(initial=0)) + 1
        up = np.full(longest, _BASE, np.uint64)
        up[0] = 1
        self.powers = np.cumprod(up)[self.place]
        self.running = np.append(np.uint64(0), np.cumsum(_VALUES[self.letters] * self.powers))
        self.sums = self.running[self.ends] - self.running[self.ends - self.sizes]

    def without_each(self) -> np.ndarray:
        """Sums of the words that are left when each letter goes."""
        at = np.arange(len(self.letters))
        before = self.running[at] - self.running[(self.ends - self.sizes)[self.owner]]
        after = self.running[self.ends[self.owner]] - self.running[at + 1]
        return before + after * np.uint64(pow(_BASE, -1, 2**64))

    def with_each(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the letters before ``letter`` in the alphabet, and the sums with it in their stead."""
        at = np.flatnonzero(self.letters < letter)
        change = (_VALUES[letter] - _VALUES[self.letters[at]]) * self.powers[at]
        return at, self.sums[self.owner[at]] + change


def _blocks_and_bits(sums: np.ndarray, sizes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block of each word in the filter of its length, and the bits it sets there."""
    hashes = mix(sums + sizes.astype(np.uint64))
    shard = np.minimum(sizes, LONGEST_SHARD + 1)
    blocks = firsts[shard] + ((hashes >> np.uint64(32)) * (firsts[shard + 1] - firsts[shard]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(sums), np.uint64)
    for k in range(WORD_BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return blocks, bits


def build_filters(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray, bytes]:
    """First block of each length's filter, the blocks of all filters, and the letters in use."""
    shards = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST_SHARD + 1)).alias("size")).count().collect()
    wanted = np.zeros(LONGEST_SHARD + 2)
    for size, words in shards:
        wanted[size] = -(-words // BLOCK_WORDS)
    wanted = np.ceil(wanted * min(1.0, MOST_BLOCKS / max(wanted.sum(), 1)))
    firsts = np.append(0, np.cumsum(wanted)).astype(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["word"].to_pylist())
            blocks, bits = _blocks_and_bits(words.sums, words.sizes, firsts)
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(bits.view(np.int64))], names=["block", "bits"])

    filled = (vocabulary.select("word").mapInArrow(place, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    blocks = np.zeros(int(firsts[-1]) + 1, np.uint64)  # one more, for lengths without words
    blocks[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    return firsts, blocks, "".join(sorted(r["letter"] for r in letters)).encode("latin-1")


def likely_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Edits of each word that the filters know: word, near; each pair from one side only."""
    filters = vocabulary.sparkSession.sparkContext.broadcast(build_filters(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, blocks, letters = filters.value

        def probe(group: list[str]) -> pa.RecordBatch:
            words, found, near = Words(group), [], []

            def known(at: np.ndarray, sums: np.ndarray, sizes: np.ndarray) -> list[int]:
                where, bits = _blocks_and_bits(sums, sizes, firsts)
                inside = sizes >= LEAST_LETTERS
                inside[inside] = blocks[where[inside]] & bits[inside] == bits[inside]
                return at[inside].tolist()

            owner, place = words.owner, words.place
            for i in known(np.arange(len(owner)), words.without_each(), words.sizes[owner] - 1):
                word, p = group[owner[i]], place[i]
                found.append(word)
                near.append(word[:p] + word[p + 1:])
            for letter in letters:
                at, sums = words.with_each(letter)
                for i in known(at, sums, words.sizes[owner[at]]):
                    word, p = group[owner[i]], place[i]
                    found.append(word)
                    near.append(word[:p] + chr(letter) + word[p + 1:])
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(near, pa.string())], names=["word", "near"])

        for batch in batches:
            group, size = [], 0
            for word in batch["word"].to_pylist():
                group.append(word)
                size += len(word)
                if size >= PROBE_LETTERS:
                    yield probe(group)
                    group, size = [], 0
            if group:
                yield probe(group)

    return spread(vocabulary.select("word"), "word").mapInArrow(run, "word string, near string").distinct()


def _with_roots(words: DataFrame) -> DataFrame:
    """Follow forms to the last one.  Each step doubles the distance, and forms get ever more frequent, so few are needed."""
    steps = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        steps = materialize(steps, "roots")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        if not joined.where("next is not null").limit(1).count():
            break
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_count: int = LEAST_COUNT, typo_rate: int = TYPO_RATE) -> DataFrame:
    """The vocabulary with its variants: word, form, root, n, n_near, form_n."""
    # letters left out can leave a word too short
    frequent = count_words(docs, typo_rate).where((F.col("n") >= least_count) & (F.length("word") >= LEAST_LETTERS))
    vocabulary = materialize(frequent, "vocabulary")
    counts = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = likely_neighbours(vocabulary).join(counts, "near").join(vocabulary, "word")
    links = materialize(pairs.select("word", "n", "near", "near_n"), "neighbours")
    both = links.select("word", "near", "near_n").unionByName(
        links.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    form_n = -F.col("best.minus_n")
    is_form = form_n >= FORM_RATIO * F.col("n")
    words = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, form_n).alias("form_n"))
    return _with_roots(materialize(words, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
