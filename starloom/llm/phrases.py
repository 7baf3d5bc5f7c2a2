"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted by prefix-free parsing.  Wherever the hash of a few words in
a row says so, a new chunk of text begins, and the chunk before it also holds
those words.  As content alone decides, copied text gives the same chunks.  A
phrase starts in one chunk only, and all of it lies in there; so it is counted
once per distinct chunk, times the chunk's occurrences.

Longer phrases are only counted where both phrases one word shorter may be
frequent enough, by a bitmap of fixed size; it lets some rare ones pass, and
never holds back a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.textbuf import LOWER, mix, slices, span_hashes, words

# About how many words a chunk holds.
CHUNK_WORDS = 32
FILTER_BITS = 26
BREAK, BLANK = 0x0A, 0x20

# Lower case; all that ends a run of words becomes a line feed.
PLAIN = LOWER.copy()
PLAIN[[ord(c) for c in ".,;:!?\x0b\x0c\r"]] = BREAK


def text_chunks(plain: np.ndarray, offsets: np.ndarray, overlap: int) -> tuple[np.ndarray, list[bytes]]:
    """``(row, chunk)`` of all chunks of the texts.

    Words are joined by a blank, or by a line feed where a run of words ends.
    Only a text's last chunk ends with a line feed; the last ``overlap`` words of
    the others open the chunk after them.
    """
    starts, ends, bounds = words(plain, offsets)
    if not len(starts):
        return starts, []
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    breaks = np.concatenate([[0], np.cumsum(plain == BREAK)])
    gap = np.full(len(starts), BREAK, np.uint8)
    gap[:-1][(row[1:] == row[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])] = BLANK
    # The words and the gaps after them, end to end.
    size = ends - starts
    at = np.concatenate([[0], np.cumsum(size + 1)])
    flat = np.empty(at[-1], np.uint8)
    flat[at[1:] - 1] = gap
    word = np.repeat(np.arange(len(starts)), size)
    within = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    flat[at[word] + within] = plain[starts[word] + within]

    hashes = span_hashes(plain, starts, ends)
    opens = np.zeros(len(starts), bool)
    places = len(starts) - overlap + 1
    if places > 0:
        seed = np.zeros(places, np.uint64)
        for k in range(overlap):
            seed = mix(seed + hashes[k : k + places])
        opens[:places] = (seed % np.uint64(CHUNK_WORDS) == 0) & (row[:places] == row[overlap - 1 :])
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    first = np.flatnonzero(opens)
    after = np.append(first[1:], len(starts))
    inner = np.append(row[first[1:]] == row[first[:-1]], False)
    stop = np.where(inner, at[np.minimum(after + overlap, len(starts))] - 1, at[after])
    data = flat.tobytes()
    return row[first], [data[a:z] for a, z in zip(at[first].tolist(), stop.tolist())]


def _chunks(overlap: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, end, data, offsets in slices(b.column(1), 1 << 20):
                row, chunks = text_chunks(PLAIN[data], offsets, overlap)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(first + row)), pa.array(chunks, pa.binary()).cast(pa.string())], ["lang", "chunk"])

    return run


def _in_filter(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (wanted[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _phrases(n: int, overlap: int, wanted: np.ndarray | None):
    """Counts of phrases of ``n`` words in chunks that occur ``times`` times."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs = b.column("lang").dictionary_encode()
            code = langs.indices.to_numpy().astype(np.uint64)
            times = b.column("times").to_numpy()
            for first, end, data, offsets in slices(b.column("chunk"), 2 << 20):
                starts, ends, bounds = words(data, offsets)
                row = np.repeat(np.arange(end - first), np.diff(bounds))
                padded = np.append(data, np.uint8(BREAK))
                whole = data[offsets[1:] - 1] == BREAK
                own = bounds[1:] - np.where(whole, 0, overlap)
                good = np.arange(len(starts)) < own[row]
                for k in range(n - 1):
                    good[: len(starts) - k] &= padded[ends[k:]] == BLANK
                    good[len(starts) - k :] = False
                at = np.flatnonzero(good)
                if wanted is not None:
                    for k in (0, 1):
                        at = at[_in_filter(wanted, span_hashes(data, starts[at + k], ends[at + k + n - 2]))]
                start, stop = starts[at], ends[at + n - 1]
                names = span_hashes(data, start, stop) + mix(code[first + row[at]] + np.uint64(1))
                _, one, place = np.unique(names, return_index=True, return_inverse=True)
                count = np.bincount(place, times[first + row[at]], len(one)).astype(np.int64)
                flat = data.tobytes()
                found = [flat[a:z] for a, z in zip(start[one].tolist(), stop[one].tolist())]
                yield pa.RecordBatch.from_arrays([
                    b.column("lang").take(pa.array(first + row[at[one]])), pa.array(found, pa.binary()).cast(pa.string()),
                    pa.array(count)], ["lang", "phrase", "f"])

    return run


def _bits(batches) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for _, _, data, offsets in slices(b.column(0)):
            bit = span_hashes(data, offsets[:-1], offsets[1:]) & np.uint64((1 << FILTER_BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(bit.astype(np.int32))], ["bit"])


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with one bit of every phrase."""
    bits = phrases.select("phrase").mapInArrow(_bits, "bit int")
    parts = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, bit & 63))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[parts["at"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How often phrases of up to ``longest`` words occur in each language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``f`` of those that occur at
    least ``least`` times, and ``lang`` and ``n``, all words of each language.
    Words are what stands between blanks and tabs; phrases never reach across
    punctuation or line ends.  Texts without a language count as ``und``, null
    texts as empty.
    """
    overlap = max(longest - 1, 1)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text)
    chunks = texts.mapInArrow(_chunks(overlap), "lang string, chunk string")
    chunks = stored(chunks.groupBy("lang", "chunk").agg(F.count("*").alias("times")), "phrase-chunks")
    found, total, wanted = None, None, None
    for n in range(1, longest + 1):
        counts = chunks.mapInArrow(_phrases(n, overlap, wanted), "lang string, phrase string, f long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).withColumn("n_words", F.lit(n))
        if n == 1:
            counts = stored(counts, "phrase-words")
            total = counts.groupBy("lang").agg(F.sum("f").alias("n"))
            often = counts.where(F.col("f") >= least)
        else:
            often = stored(counts.where(F.col("f") >= least), "phrase-counts")
        found = often if found is None else found.union(often)
        wanted = _filter(often) if n < longest else None
    return found.select("lang", "phrase", "n_words", "f"), total


def collocations(
    docs: DataFrame, top: int = 2000, longest: int = 3, least: int = 10, percent: int = 50, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two
    parts, which occur ``l`` and ``r`` times; its score is a million times
    ``a * a / (l * r)``, rounded down, at the cut that makes it lowest (the first
    of equal ones).  A phrase is left out when a longer one that holds it
    occurs at least ``percent`` % as often.  Equal scores rank by ``a``, then by
    the phrase's bytes.
    """
    counts, total = phrase_counts(docs, longest, least, lang, text)
    known = counts.select(F.col("lang").alias("_l"), F.col("phrase").alias("_p"), F.col("f").alias("_f"))
    phrases = counts.where("n_words > 1").withColumn("w", F.split("phrase", " "))

    part = lambda begin, size: F.array_join(F.slice("w", begin, size), " ")
    cuts = phrases.select("lang", "phrase", "f", "w", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "f", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known, (F.col("lang") == F.col("_l")) & (F.col(side) == F.col("_p"))).withColumnRenamed("_f", name).drop("_l", "_p", side)
    # Products of three counts may pass 64 bits.
    wide = lambda c: f"cast({c} as decimal(15, 0))"
    score = F.expr(f"1000000BD * {wide('f')} * {wide('f')} div ({wide('l')} * {wide('r')})")
    scored = cuts.groupBy("lang", "phrase", F.col("f").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("m"))

    inner = phrases.where("n_words > 2").select("lang", "f", "w", "n_words", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"))
    inner = inner.select("lang", "f", "w", "size", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("at"))
    longer = inner.groupBy(F.col("lang").alias("_l"), part(F.col("at"), F.col("size")).alias("_p")).agg(F.max("f").alias("longer"))
    scored = scored.join(longer, (F.col("lang") == F.col("_l")) & (F.col("phrase") == F.col("_p")), "left")
    scored = scored.where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    scored = scored.select("lang", "phrase", "a", "m.l", "m.r", "m.score")
    # The best of each share first, so that no task ranks a whole language.
    scored = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(F.broadcast(total), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
