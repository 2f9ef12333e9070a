"""Phrases whose words occur together more often than they occur apart.

Words that are frequent enough get numbers, and every text is stored once as a
stream of them. Phrases grow word by word: one can only be frequent if the phrase
without its last word is, so the scan for frequent phrases of one length also
gathers the candidates of the next. Candidates are broadcast as double-array tries
of bounded size over the digits of their words' numbers; all places of a stream
advance through a trie together, a digit at a time, and the states where they end
are counted. Every trie sees the whole corpus, so no phrase is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from topicloom.llm.textblocks import Block, blocks, mix, span_hashes
from topicloom.operators.features import dense_index
from topicloom.session import materialize, read_table, ship_package

DICTIONARY_WORDS = 8_000_000
TRIE_PHRASES = 1_000_000
STREAM_BYTES = 1 << 21
DIGIT_BITS = 4
STOP = -1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAKS, _BLANKS = ".,;:!?\n\v\f\r", " \t"
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]
_IS_BREAK = np.isin(np.arange(256), [ord(c) for c in _BREAKS])
_IS_WORD = ~(_IS_BREAK | np.isin(np.arange(256), [ord(c) for c in _BLANKS]))


def _keys(block: Block, start: np.ndarray, end: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Negative 64-bit keys of words and their languages; letter case A-Z does not count."""
    language = block.batch["language"].to_numpy().view(np.uint64)
    return (mix(span_hashes(_BYTES[block.data], start, end) + language[row]) | np.uint64(1 << 63)).view(np.int64)


def word_stream(block: Block) -> np.ndarray:
    """Keys of all words of a block in order, with ``STOP`` after each piece of text."""
    meets = np.zeros(len(block.data) + 1, bool)
    meets[block.bounds] = True
    inside = np.concatenate([[False], _IS_WORD[block.data], [False]])
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | meets[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | meets[1:])) + 1
    piece = np.cumsum(_IS_BREAK[block.data] | meets[:-1])[start]
    keys = _keys(block, start, end, np.searchsorted(block.bounds, start, "right") - 1)
    return np.append(np.insert(keys, np.flatnonzero(np.diff(piece)) + 1, STOP), STOP)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "word"):
        every = np.arange(len(block.bounds) - 1)
        keys = _keys(block, block.bounds[:-1], block.bounds[1:], every)
        yield block.batch.append_column("key", pa.array(keys))


class PhraseTrie:
    """Double-array trie of phrases of one length, given as sorted rows of word numbers.

    A state is a cell. The next one for a digit lies at the state's base plus the digit,
    if that cell names the state as its parent. The first word's state is looked up
    directly; the base of a last state is the phrase's place in the rows.
    """

    def __init__(self, phrases: np.ndarray):
        bits = int(phrases.max()).bit_length() or 1
        self.shifts = np.arange(0, bits, DIGIT_BITS)[::-1]
        self.size = phrases.shape[1]
        digits = (phrases[:, 1:, None] >> self.shifts & (1 << DIGIT_BITS) - 1).reshape(len(phrases), -1)
        steps = np.hstack([phrases[:, :1], digits])
        new = np.ones(steps.shape, bool)
        new[1:] = np.logical_or.accumulate(steps[1:] != steps[:-1], axis=1)
        # Nodes are numbered level by level, so the children of a node are neighbours.
        node = np.cumsum(new, axis=0) - 1
        node += np.append(0, np.cumsum(new.sum(axis=0))[:-1])
        at = [np.flatnonzero(x) for x in new.T]
        parent = np.concatenate([node[rows, d] for d, rows in enumerate(at[1:])])
        digit = np.concatenate([steps[rows, d + 1] for d, rows in enumerate(at[1:])])
        roots = len(at[0])
        base, cells = self._place(parent, digit, roots)
        cell = np.concatenate([np.arange(roots), roots + base[parent] + digit])
        self.base, self.check = np.zeros(roots + cells, np.int32), np.full(roots + cells, -1, np.int32)
        self.base[cell] = np.append(roots + base, np.zeros(len(cell) - len(base), np.int64))
        self.check[cell[roots:]] = cell[parent]
        self.ends = cell[node[:, -1]].astype(np.int32)
        self.base[self.ends] = np.arange(len(phrases))
        self.first = int(phrases[0, 0])
        self.start = np.full(int(phrases[-1, 0]) - self.first + 1, -1, np.int32)
        self.start[phrases[at[0], 0] - self.first] = np.arange(roots)

    @staticmethod
    def _place(parent: np.ndarray, digit: np.ndarray, roots: int) -> tuple[np.ndarray, int]:
        """A base for each parent such that no two children share a cell, and the number of cells.

        All parents of about one size try a random base at once; those that meet no
        other keep it. Large ones go first, and the space grows when tries fail.
        """
        rng = np.random.default_rng(0)
        children = np.bincount(parent)
        cells, wide = len(parent) * 3 // 2, 1 << DIGIT_BITS
        base, owner = np.zeros(len(children), np.int64), np.full(cells + wide, -1, np.int64)
        for least in (wide // 2, wide // 4, 2, 1):
            left = np.flatnonzero((children[parent] >= least) & (children[parent] < (2 * least if least < wide // 2 else wide + 1)))
            tries = 0
            while len(left):
                tries += 1
                if tries % 8 == 0:
                    owner = np.append(owner, np.full(cells // 8 + wide, -1, np.int64))
                    cells = len(owner) - wide
                who = parent[left]
                pending = np.flatnonzero(np.bincount(who))
                base[pending] = rng.integers(0, cells + 1, len(pending))
                cell = base[who] + digit[left]
                free = owner[cell] < 0
                owner[cell[free]] = who[free]
                lost = np.zeros(len(children), bool)
                lost[who[~free | (owner[cell] != who)]] = True
                undo = free & lost[who] & (owner[cell] == who)
                owner[cell[undo]] = -1
                left = left[lost[who]]
        return base, len(owner)

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where a phrase starts, and the states where it ends."""
        at = np.flatnonzero((stream >= self.first) & (stream < self.first + len(self.start)))
        state = self.start[stream[at] - self.first]
        for ahead in range(self.size):
            if ahead:
                word = stream[at + ahead]
                for shift in self.shifts:
                    cell = self.base[state] + (word >> shift & (1 << DIGIT_BITS) - 1)
                    known = self.check[cell] == state
                    at, state, word = at[known], cell[known], word[known]
            if ahead + 1 < self.size:
                known = (state >= 0) & (stream[at + ahead + 1] >= 0)
                at, state = at[known], state[known]
        return at, state


def _streams(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[np.ndarray]:
    for batch in batches:
        for row in batch.column(0):
            yield np.frombuffer(row.as_buffer(), kind)


def number_words(docs: DataFrame, keys: Callable[[int, int], np.ndarray], words: int) -> DataFrame:
    """Streams of word numbers (32-bit), ``STOP`` for other words and between pieces; stored.

    ``keys`` gives the sorted keys of a range of numbers; each range is broadcast alone.
    """
    streams = None
    for low in range(0, max(words, 1), DICTIONARY_WORDS):
        last = low + DICTIONARY_WORDS >= words
        # A last key above all others gives every search a place.
        known = np.append(keys(low, low + DICTIONARY_WORDS), np.iinfo(np.int64).max)
        known = docs.sparkSession.sparkContext.broadcast(known)

        def run(batches: Iterator[pa.RecordBatch], low=low, last=last, known=known, texts=streams is None):
            for stream in map(word_stream, blocks(batches, limit=STREAM_BYTES)) if texts else _streams(batches, np.int64):
                at = np.searchsorted(known.value, stream)
                hit = known.value[at] == stream
                stream = np.where(hit, at + low, stream)
                packed = np.maximum(stream, STOP).astype(np.int32) if last else stream
                yield pa.RecordBatch.from_arrays([pa.array([packed.tobytes()], pa.binary())], ["stream"])

        streams = materialize((docs if streams is None else streams).mapInArrow(run, "stream binary"))
        known.unpersist()
    return streams


def _tally(*found: tuple[bool, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    longer = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
    return pa.RecordBatch.from_arrays([pa.array(longer, pa.bool_()), pa.array(np.concatenate([x[1] for x in found]), pa.int64()),
                                       pa.array(np.concatenate([x[2] for x in found]), pa.int64())], ["longer", "key", "n"])


def _scan(streams: DataFrame, trie: PhraseTrie | None, low: int, extend: bool) -> DataFrame:
    """Sums over the corpus: how often each phrase occurs, and with which next word.

    ``key`` is a phrase's number or, where ``longer``, that and the next word's. Without
    a trie the phrases are single words, which are counted already. Stored.
    """
    shared = streams.sparkSession.sparkContext.broadcast(trie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        counts = np.zeros(len(trie.base) if trie else 0, np.int64)
        for stream in _streams(batches, np.int32):
            if trie:
                at, state = trie.find(stream)
                counts += np.bincount(state, minlength=len(counts))
                number, size = low + trie.base[state].astype(np.int64), trie.size
            else:
                at = np.flatnonzero(stream >= 0)
                number, size = stream[at].astype(np.int64), 1
            if extend:
                word = stream[at + size]
                codes = number[word >= 0] << 32 | word[word >= 0]
                yield _tally((True, *np.unique(codes, return_counts=True)))
        if trie:
            found = counts[trie.ends]
            yield _tally((False, low + np.flatnonzero(found), found[found > 0]))

    out = materialize(streams.mapInArrow(run, "longer boolean, key long, n long")
                      .groupBy("longer", "key").agg(F.sum("n").alias("n")))
    shared.unpersist()
    return out


def frequent_phrases(streams: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``words`` (array of word numbers) and count ``n`` of each phrase of 2 to ``max_words`` words."""
    found = []
    scans = _scan(streams, None, 0, True)
    before = None
    for size in range(2, max_words + 1):
        codes = scans.where(F.col("longer") & (F.col("n") >= min_count)).select("key")
        codes = dense_index(codes, "key", "number").withColumn("last", F.col("key").bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
        prefix = F.shiftright("key", 32).cast("int")
        if before is None:
            phrases = codes.select("number", F.array(prefix, "last").alias("words"))
        else:
            phrases = (codes.withColumn("prefix", prefix)
                       .join(before.select(F.col("number").alias("prefix"), F.col("words").alias("head")), "prefix")
                       .select("number", F.concat("head", F.array("last")).alias("words")))
        before = phrases = materialize(phrases)
        scans = None
        for low in range(0, phrases.count(), TRIE_PHRASES):
            part = phrases.where(F.col("number").between(low, low + TRIE_PHRASES - 1)).toArrow()
            words = part["words"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            trie = PhraseTrie(words[np.argsort(part["number"].to_numpy())].astype(np.int64))
            scan = _scan(streams, trie, low, size < max_words)
            scans = scan if scans is None else scans.unionAll(scan)
        if scans is None:
            break
        counted = scans.where(~F.col("longer")).select(F.col("key").alias("number"), "n")
        found.append(phrases.join(counted, "number").select("words", "n"))
    empty = streams.sparkSession.createDataFrame([], "words array<int>, n long")
    for phrases in found:
        empty = empty.unionAll(phrases)
    return materialize(empty)


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", min_count: int = 10,
                 max_words: int = 3, top: int = 2000) -> DataFrame:
    """The best-scoring phrases of 2 to ``max_words`` words of each language.

    Letters A-Z are lower-cased; phrases do not cross ``.,;:!?`` or line ends. A phrase
    found ``a`` times (at least ``min_count``), cut into parts found ``l`` and ``r`` times,
    scores a million times a²/(l·r), rounded down; its worst cut counts, the earliest of
    equals. Phrases that mostly occur inside one longer frequent phrase (half of the time
    or more) are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``. Null text counts as empty and a null
    language as ``und``; repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(text).alias("text"), F.coalesce(language, F.lit("und")).alias("lang"))
    docs = docs.withColumn("language", F.xxhash64("lang"))
    raw = (docs.select("lang", "language", F.explode(F.split("text", rf"[{_BREAKS}{_BLANKS}]+")).alias("word"))
           .where("word != ''").groupBy("lang", "language", "word").agg(F.count("*").alias("n")))
    counts = materialize(raw.groupBy("lang", "language", F.translate("word", _UPPER, _LOWER).alias("word"))
                         .agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= min_count)
    words = frequent.mapInArrow(_with_keys, "lang string, language long, word string, n long, key long")
    words = materialize(dense_index(words, "key", "number").select("lang", "word", "n", "key", "number"))

    def keys(low: int, high: int) -> np.ndarray:
        part = words.where((F.col("number") >= low) & (F.col("number") < high)).select("key").toArrow()
        return np.sort(part["key"].to_numpy())

    streams = number_words(docs.select("text", "language"), keys, words.count())
    phrases = frequent_phrases(streams, min_count, max_words)

    parts = phrases.unionAll(words.select(F.array("number"), "n"))
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = (cuts.withColumn("left", F.slice("words", 1, F.col("k")))
            .withColumn("right", F.slice("words", F.col("k") + 1, F.size("words")))
            .join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    # Products can pass 64 bits, so they are taken as decimals of 38 digits.
    big = lambda c: F.col(c).cast("decimal(16,0)")
    cuts = cuts.withColumn("up", F.lit(1_000_000).cast("decimal(7,0)") * (big("a") * big("a")).cast("decimal(31,0)"))
    cuts = cuts.withColumn("down", big("l") * big("r")).withColumn("score", F.expr("up div down"))
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).select("n", F.size("words").alias("size"), "words",
                                                      F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("k"))
    inner = (inner.select("n", "k", "words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
             .groupBy(F.slice("words", F.col("at"), F.col("k")).alias("words")).agg(F.max("n").alias("longer")))
    scored = (scored.join(inner, "words", "left").where("longer is null or 100 * longer < 50 * a")
              .join(words.select(F.array("number").alias("one"), "lang"), F.slice("words", 1, 1) == F.col("one")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    scored = materialize(scored.select("lang", "words", "a", "cut", F.rank().over(best).alias("place"))
                         .where(F.col("place") <= top).drop("place"))
    # Only what can be listed, ties included, needs its words.
    spelled = (scored.select("words", F.posexplode("words").alias("at", "number"))
               .join(words.select("number", "word"), "number")
               .groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled")))
    listed = (scored.join(spelled, "words").join(totals, "lang")
              .select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (listed.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words per language, over all documents."""
    return collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))
