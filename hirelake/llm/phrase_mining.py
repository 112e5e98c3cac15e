"""Collocations: phrases whose words stand together far more often than apart, per language.

Counting every phrase of a corpus moves every rare one across the cluster. So a
first pass only finds out which phrases can be frequent. Every batch of
documents summarises its phrases as short hash codes with counts, dealt over
partitions of the hash range, and each partition merges its summaries by the
rule of Misra and Gries: when there are more codes than its capacity, the count
of the first code too many is taken off all, and those at zero go. With a
capacity above total count / threshold, what is taken off in all stays below
the threshold, so no frequent phrase is lost. A second pass counts the
phrases that are left, as text, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.plans.lineage import cut_lineage

BREAK = b"."  # Stands between pieces, and so can't be a word.
PLAIN = bytes(
    ord(BREAK) if c in b".,;:!?\n\x0b\x0c\r" else ord(" ") if c == ord("\t") else ord(bytes([c]).lower()) for c in range(256)
)
TEXT_AT_ONCE = 1 << 22  # Bytes of text that a task takes apart together.
TEXT_PER_PARTITION = 1 << 23  # Bytes of text whose phrases meet in one summary; with more memory a larger value gives longer rows.
CAPACITY_SHARE = 2  # Codes kept, as a multiple of total count / threshold.
FILTER_BYTES = 1 << 27  # Largest filter sent to every task.
BITS_PER_CODE = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
SUMMARY = "part int, low binary, high binary, repeated binary, counts binary"
COUNTED = "lang string, phrase string, words int, count long"


class Pieces:
    """The words of many texts of one language, as numbers into a dictionary, and all their phrases."""

    def __init__(self, lang: str, texts: pa.Array, longest: int):
        joined = b" . ".join(t.encode("utf-8") for t in texts.to_pylist() if t).translate(PLAIN).replace(BREAK, b" . ")
        tokens = pc.ascii_split_whitespace(pa.array([(b". " + joined + b" .").decode("utf-8")], pa.large_string())).flatten()
        coded = tokens.dictionary_encode()
        self.dictionary, self.numbers = coded.dictionary, coded.indices.to_numpy()
        seed = xxhash.xxh64_intdigest(lang)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in self.dictionary.to_pylist()), np.uint64)
        is_word = np.fromiter((w != "" and w != "." for w in self.dictionary.to_pylist()), bool)
        word, code = is_word[self.numbers], hashes[self.numbers]
        self.n_words = int(word.sum())
        self.starts, self.codes = [np.flatnonzero(word)], [code[word]]
        inside, total = word, code
        for length in range(2, longest + 1):
            inside = inside[:-1] & word[length - 1 :]
            total = total[:-1] * MIX + code[length - 1 :]
            total = (total ^ (total >> np.uint64(29))) * MIX
            self.starts.append(np.flatnonzero(inside))
            self.codes.append((total ^ (total >> np.uint64(32)))[inside])

    def counted(self, length: int, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Phrases of that length at the given places, each once, and how often."""
        size = len(self.dictionary)
        key = self.numbers[starts].astype(np.int64)
        for k in range(1, length):
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * size + self.numbers[starts + k]
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        parts = [self.dictionary.take(pa.array(self.numbers[starts[first] + k])) for k in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", parts[0].type)), counts


def _by_language(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, Pieces]]:
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = [0, *np.flatnonzero(np.diff(ends // TEXT_AT_ONCE)) + 1, len(ends)]
        for part in (batch.slice(a, b - a) for a, b in zip(edges, edges[1:])):
            for lang in pc.unique(part["lang"]).to_pylist():
                yield lang, Pieces(lang, part["text"].filter(pc.equal(part["lang"], lang)), longest)


def _split_code(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition (the first bits of a code) and the 32 bits after them."""
    parts = (codes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    return parts, (codes >> np.uint64(32 - bits)).astype(np.uint32)


def _pack(part: int, items: np.ndarray, counts: np.ndarray) -> dict:
    """A summary row. Sorted codes are kept as gaps in two halves, which compress well; most counts are one."""
    gaps = np.diff(items, prepend=np.uint32(0)).view(np.uint16)
    many = np.flatnonzero(counts > 1)
    return {
        "part": part, "low": gaps[0::2].tobytes(), "high": gaps[1::2].tobytes(),
        "repeated": many.astype(np.uint32).tobytes(), "counts": counts[many].astype(np.uint64).tobytes(),
    }


def _total(row: dict) -> int:
    counts = np.frombuffer(row["counts"], np.uint64)
    return len(row["low"]) // 2 - len(counts) + int(counts.sum())


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    low, high = (np.frombuffer(row[c], np.uint16).astype(np.uint32) for c in ("low", "high"))
    items = np.cumsum(low | high << np.uint32(16), dtype=np.uint32)
    counts = np.ones(len(items), np.int64)
    counts[np.frombuffer(row["repeated"], np.uint32)] = np.frombuffer(row["counts"], np.uint64)
    return items, counts


def _added(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(items, kind="stable")
    items, counts = items[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]])) if len(items) else np.empty(0, np.int64)
    return items[first], np.add.reduceat(counts, first) if len(items) else counts


def merged(summaries: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(items, counts, error) of all summaries: at most capacity items, whose true counts are up to error higher.

    An item that is missing has a true count of at most error, which stays
    below total count / capacity.
    """
    items, counts, error = np.empty(0, np.uint32), np.empty(0, np.int64), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def merge() -> None:
        nonlocal items, counts, error, size
        items, counts = _added(*(np.concatenate(c) for c in zip((items, counts), *waiting)))
        waiting.clear()
        size = 0
        if len(items) > capacity:
            off = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            left = counts > off
            items, counts, error = items[left], counts[left] - off, error + off

    for summary in summaries:
        waiting.append(summary)
        size += len(summary[0])
        if size > 2 * capacity:
            merge()
    merge()
    return items, counts, error


def _probes(items: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places for each item in a filter of size bits, a power of two."""
    mask = np.uint32(size - 1)
    return items & mask, (items * np.uint32(0x85EBCA6B) >> np.uint32(7)) & mask


def _filter_of(items: np.ndarray) -> bytes:
    size = 1 << max(3, math.ceil(math.log2(max(1, BITS_PER_CODE * len(items)))))
    bits = np.zeros(size, bool)
    for place in _probes(items, size):
        bits[place] = True
    return np.packbits(bits, bitorder="little").tobytes()


class FrequentCodes:
    """Tells which codes may belong to frequent phrases, by a small filter for each partition."""

    def __init__(self, filters: dict[int, bytes], bits: int):
        self.bits = bits
        sizes = [len(filters.get(p, b"\0")) for p in range(1 << bits)]
        self.table = np.frombuffer(b"".join(filters.get(p, b"\0") for p in range(1 << bits)), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.sizes = np.array(sizes, np.uint32) * np.uint32(8)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        parts, items = _split_code(codes, self.bits)
        found, start = np.ones(len(codes), bool), self.starts[parts]
        for place in _probes(items, self.sizes[parts]):
            found &= (self.table[start + (place >> np.uint32(3))] >> (place & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
        return found


def frequent_codes(texts: DataFrame, longest: int, min_count: int) -> FrequentCodes | None:
    """First pass: the codes that phrases of min_count or more occurrences can have; None if they are too many to send out."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(31, max(0, math.ceil(math.log2(max(1, size / TEXT_PER_PARTITION)))))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in _by_language(batches, longest):
            codes, counts = np.unique(np.concatenate(pieces.codes) >> np.uint64(32 - bits), return_counts=True)
            parts = (codes >> np.uint64(32)).astype(np.int64)
            present, first = np.unique(parts, return_index=True)
            ends = np.append(first[1:], len(parts))
            rows = [_pack(p, codes[a:b].astype(np.uint32), counts[a:b]) for p, a, b in zip(present.tolist(), first, ends)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=packed)

    packed = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("low", "high", "repeated", "counts"))])

    def survivors(summaries: pa.Table) -> pa.Table:
        rows = summaries.to_pylist()
        total = sum(map(_total, rows))
        items, counts, error = merged(map(_unpack, rows), CAPACITY_SHARE * total // min_count + 1)
        bits_set = _filter_of(items[counts + error >= min_count])
        return pa.table({"part": pa.array([summaries["part"][0].as_py()], pa.int32()), "bits": pa.array([bits_set], pa.binary())})

    filters = cut_lineage(
        texts.mapInArrow(summarise, SUMMARY).groupBy("part").applyInArrow(survivors, "part int, bits binary")
    )
    if (filters.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) + (1 << bits) > FILTER_BYTES:
        return None
    return FrequentCodes({r["part"]: bytes(r["bits"]) for r in filters.collect()}, bits)


def phrase_counts(docs: DataFrame, longest: int, min_count: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, words, count) of all phrases of up to longest words with min_count or more occurrences.

    The row with an empty phrase has the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.where(F.col("text").isNotNull())
    frequent = frequent_codes(texts, longest, min_count)
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, pieces in _by_language(batches, longest):
            rows = [(pa.array([""], pa.large_string()), np.array([pieces.n_words]))]
            for length, (starts, codes) in enumerate(zip(pieces.starts, pieces.codes), 1):
                # Without a filter every phrase is counted, which only costs more.
                rows.append(pieces.counted(length, starts if sent.value is None else starts[sent.value(codes)]))
            for length, (phrases, counts) in enumerate(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(counts)), phrases.cast(pa.string()),
                     pa.repeat(pa.scalar(length, pa.int32()), len(counts)), pa.array(counts, pa.int64())],
                    names=["lang", "phrase", "words", "count"],
                )

    counted = texts.mapInArrow(count, COUNTED).groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return counted.where((F.col("count") >= min_count) | (F.col("words") == 0))


def _stretch(words: Column, start: int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, F.lit(start), F.lit(length) if isinstance(length, int) else length), " ")


def collocations(
    docs: DataFrame, longest: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the top phrases of 2 to longest words of each language.

    A-Z count as a-z. Words are parted by blanks and tabs, and no phrase goes
    across . , ; : ! ? or a line break. a is how often the phrase stands in the
    texts, overlaps included, and l and r how often the two parts do into which
    it is cut. score is a million times a * a / (l * r), rounded down, for the
    cut where that is lowest. Phrases that stand in one longer frequent phrase
    for covered_percent or more of their occurrences are left out. n is the
    number of all words of the language. Equal scores go by a, then phrase.

    A null language is `und`. Null, empty and blank texts have no words, a text
    of any length is read as a whole, repeated rows count again, and an empty
    table gives no rows.
    """
    counts = cut_lineage(phrase_counts(docs, longest, min_count, text_col, lang_col))
    phrases = counts.where(F.col("words") > 1).withColumn("w", F.split("phrase", " "))
    part = counts.select("lang", F.col("phrase").alias("part"), "count")

    cuts = phrases.select(
        "lang", "phrase", F.col("count").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k", _stretch(F.col("w"), 1, F.col("k")).alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"),
    )
    cuts = cuts.join(part.withColumnsRenamed({"part": "first", "count": "l"}), ["lang", "first"]).join(
        part.withColumnsRenamed({"part": "rest", "count": "r"}), ["lang", "rest"]
    )
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumn("above", a * a * 1_000_000).withColumn("below", l * r).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = [(start, length) for length in range(2, longest) for start in range(1, longest - length + 2)]
    if inner:
        stretches = F.array(*[F.when(F.col("words") >= s + n - 1, F.when(F.col("words") > n, _stretch(F.col("w"), s, n))) for s, n in inner])
        covered = phrases.where(F.col("words") > 2).select("lang", F.explode(stretches).alias("phrase"), "count")
        covered = covered.where(F.col("phrase").isNotNull()).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
        scored = scored.join(covered, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
        )

    # The best of each of many hashed parts first, so that a large language doesn't meet in one task.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    spread = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = spread.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where(F.col("words") == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
