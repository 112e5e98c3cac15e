"""Benchmark decontamination by greedy string tiling.

A document leaks a test item when the passages they share, taken in any order,
cover most of the item. Shared passages are found as tiles: the longest run of
tokens that both have and no tile has used yet is marked, again and again, down
to a minimum length. Running Karp-Rabin hashes of all windows of a length find
such runs in linear time.

Only texts that share a minimum-length run (a seed) with an item are tiled.
Documents first pass a bitmap of seed hashes of fixed size; what passes is
joined with the items by seed, so neither table is ever held in one place.
An item's most frequent seeds are left out of the join as long as they cover
too little of it to make a leak alone: a stock phrase that many documents and
items share brings no pair about, and no leak is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.plans.lineage import cut_lineage

BLANKED = bytes(b if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BITMAP_BITS = 23


def tokens_of(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words in lower case; white space and ASCII punctuation part words."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(BLANKED).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def window_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every window of the given length, modulo 2^64."""
    n = len(tokens) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * _powers(BASE, len(tokens)), dtype=np.uint64)])
    return (sums[length:] - sums[:n]) * _powers(INVERSE, n)


def _free_windows(used: np.ndarray, length: int) -> np.ndarray:
    marks = np.concatenate([[0], np.cumsum(used)])
    return marks[length:] == marks[: len(marks) - length]


def _common(doc, item, doc_used, item_used, length) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of both sides' windows, and the document windows that meet a free item window."""
    d, i = window_hashes(doc, length), window_hashes(item, length)
    i_free = _free_windows(item_used, length)
    return d, i, np.flatnonzero(_free_windows(doc_used, length) & np.isin(d, i[i_free]))


def tile(doc: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """(position in doc, position in item, length) of the greedy tiles, longest first."""
    doc_used, item_used = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    tiles: list[tuple[int, int, int]] = []
    longest = min(len(doc), len(item))
    while longest >= min_match:
        low, high = min_match - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if len(_common(doc, item, doc_used, item_used, middle)[2]):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < min_match:
            break
        d, i, starts = _common(doc, item, doc_used, item_used, longest)
        open_at: dict[int, list[int]] = {}
        for at in np.flatnonzero(_free_windows(item_used, longest))[::-1]:
            open_at.setdefault(int(i[at]), []).append(int(at))
        for at in starts:
            places = open_at.get(int(d[at]), [])
            while places and item_used[places[-1] : places[-1] + longest].any():
                places.pop()
            if not places:
                if item_used.all():
                    break
                continue
            to = places[-1]
            same = np.array_equal(doc[at : at + longest], item[to : to + longest])
            if same and not doc_used[at : at + longest].any():
                doc_used[at : at + longest] = item_used[to : to + longest] = True
                tiles.append((int(at), to, longest))
        longest = min(longest, int((~item_used).sum()))
    return tiles


def seed_hashes(tokens: np.ndarray, min_match: int) -> np.ndarray:
    """Hashes of an item's shortest possible tiles by position; an item under min_match words is one tile."""
    return window_hashes(tokens, min(min_match, len(tokens)))


def _item_rows(batches: Iterator[pd.DataFrame], min_match: int, min_words: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [(i, tokens_of(x)) for i, x in zip(pdf["item_id"], pdf["text"])]
        yield pd.DataFrame(
            [
                (i, t.view(np.int64), np.unique(seed_hashes(t, min_match)).view(np.int64), min(min_match, len(t)))
                for i, t in rows
                if len(t) >= min_words
            ],
            columns=["item_id", "item_tokens", "seeds", "seed_words"],
        )


def _shared_parts(batches: Iterator[pd.DataFrame], lengths: list[int], bitmap) -> Iterator[pd.DataFrame]:
    """For each text that may share a seed: the seeds, and the tokens under them with a gap mark between parts."""
    words = bitmap.value
    for pdf in batches:
        found = []
        for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
            tokens = tokens_of(text)
            covered, shared = [], []
            for length in lengths:
                seeds = window_hashes(tokens, length)
                slot = seeds >> np.uint64(64 - BITMAP_BITS)
                hit = np.flatnonzero(words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                covered.append((hit[:, None] + np.arange(length)).ravel())
                shared.append(seeds[hit])
            if not any(map(len, shared)):
                continue
            under = np.unique(np.concatenate(covered))
            gaps = np.flatnonzero(np.diff(under) > 1) + 1
            marks = np.arange(len(gaps), dtype=np.uint64)
            found.append((
                doc_id,
                xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")),
                np.insert(tokens[under], gaps, marks).view(np.int64),
                np.insert(under, gaps, -1),
                np.unique(np.concatenate(shared)).view(np.int64),
            ))
        out = pd.DataFrame(found, columns=["doc_id", "text_key", "tokens", "positions", "seeds"])
        out["text_key"] = np.array(out["text_key"], np.uint64).view(np.int64)
        yield out


def deciding_seeds(item: np.ndarray, texts_with: dict[int, int], min_match: int, min_coverage: float) -> list[int]:
    """The item's rarer seeds, of which every text that covers min_coverage of it has at least one.

    texts_with counts the texts that have each seed. The most frequent seeds
    are passed over until those passed over could cover enough together.
    """
    places: dict[int, list[int]] = {}
    for at, seed in enumerate(seed_hashes(item, min_match).view(np.int64).tolist()):
        if seed in texts_with:
            places.setdefault(seed, []).append(at)
    ranked = sorted(places, key=lambda seed: (-texts_with[seed], seed))
    covered = np.zeros(len(item), bool)
    for k, seed in enumerate(ranked):
        for at in places[seed]:
            covered[at : at + min_match] = True
        if covered.sum() / len(item) >= min_coverage:
            return ranked[k:]
    return []


def _deciding_rows(batches: Iterator[pd.DataFrame], min_match: int, min_coverage: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [
            (r.item_id, seed)
            for r in pdf.itertuples(index=False)
            for seed in deciding_seeds(
                np.asarray(r.item_tokens, np.int64).view(np.uint64), {s["seed"]: s["texts"] for s in r.counts}, min_match, min_coverage
            )
        ]
        yield pd.DataFrame(found, columns=["item_id", "seed"])


def pairs_to_tile(texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    """(text_key, item_id) of texts (text_key, seeds) and items (item_id, item_tokens, seeds) that may cover each other."""
    text_seeds = texts.select("text_key", F.explode("seeds").alias("seed"))
    counts = (
        items.select("item_id", F.explode("seeds").alias("seed"))
        .join(text_seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("texts")), "seed")
        .groupBy("item_id")
        .agg(F.collect_set(F.struct("seed", "texts")).alias("counts"))
    )
    deciding = (
        items.select("item_id", "item_tokens")
        .join(counts, "item_id")
        .mapInPandas(
            partial(_deciding_rows, min_match=min_match, min_coverage=min_coverage),
            f"item_id {items.schema['item_id'].dataType.simpleString()}, seed long",
        )
    )
    return text_seeds.join(deciding, "seed").select("text_key", "item_id").distinct()


def _may_cover(doc: np.ndarray, item: np.ndarray, length: int, min_coverage: float) -> bool:
    """Whether the item's words under shared runs of the given length are enough; tiles cover no others."""
    shared = np.flatnonzero(np.isin(window_hashes(item, length), window_hashes(doc, length)))
    return len(np.unique(shared[:, None] + np.arange(length))) / len(item) >= min_coverage


def _tile_pairs(batches: Iterator[pd.DataFrame], min_match: int, min_coverage: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = []
        for r in pdf.itertuples(index=False):
            doc, item = np.asarray(r.tokens, np.int64).view(np.uint64), np.asarray(r.item_tokens, np.int64).view(np.uint64)
            length = min(min_match, len(item))
            if not _may_cover(doc, item, length, min_coverage):
                continue
            tiles = tile(doc, item, length)
            coverage = sum(n for _, _, n in tiles) / len(item)
            if coverage >= min_coverage:
                spans = [{"doc_word": int(r.positions[d]), "item_word": i, "words": n} for d, i, n in tiles]
                found.append((r.text_key, r.item_id, coverage, spans))
        yield pd.DataFrame(found, columns=["text_key", "item_id", "coverage", "tiles"])


def _seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Bits of the seeds' highest hash bits; the driver gets 2^17 numbers at most."""
    rows = (
        seeds.select(
            F.shiftrightunsigned("seed", 64 - BITMAP_BITS + 6).alias("word"),
            F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 63 as int))").alias("bit"),
        )
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    words = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.8,
    min_item_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item of which the document's text covers min_coverage or more.

    Returns doc_id, item_id, coverage and tiles, the shared passages by word
    position. Items under min_match words are found where they stand as a whole;
    those under min_item_words are passed over, as a word or two prove no leak.
    Null and empty texts on either side match nothing; repeated documents are
    reported once per row, repeated items once per item_id. Other columns are
    not used and not returned.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    items = cut_lineage(
        items.mapInPandas(
            partial(_item_rows, min_match=min_match, min_words=max(1, min_item_words)),
            f"item_id {benchmark.schema[item_col].dataType.simpleString()}, item_tokens array<long>, seeds array<long>, seed_words int",
        )
    )
    bitmap = spark.sparkContext.broadcast(_seed_bitmap(items.select(F.explode("seeds").alias("seed"))))
    # As many lengths as min_match at most.
    lengths = sorted(r["seed_words"] for r in items.select("seed_words").distinct().collect())
    parts = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
            partial(_shared_parts, lengths=lengths, bitmap=bitmap),
            f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_key long, tokens array<long>, "
            "positions array<long>, seeds array<long>",
        )
    )
    texts = parts.dropDuplicates(["text_key"])
    pairs = pairs_to_tile(texts, items, min_match, min_coverage)
    tiled = (
        pairs.join(texts.select("text_key", "tokens", "positions"), "text_key")
        .join(items.select("item_id", "item_tokens"), "item_id")
        .mapInPandas(
            partial(_tile_pairs, min_match=min_match, min_coverage=min_coverage),
            f"text_key long, item_id {benchmark.schema[item_col].dataType.simpleString()}, coverage double, "
            "tiles array<struct<doc_word: long, item_word: long, words: long>>",
        )
    )
    best = tiled.groupBy("text_key", "item_id").agg(
        F.max("coverage").alias("coverage"), F.max_by("tiles", "coverage").alias("tiles")
    )
    return parts.select("doc_id", "text_key").join(best, "text_key").select("doc_id", "item_id", "coverage", "tiles")
