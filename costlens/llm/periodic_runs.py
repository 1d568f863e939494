"""Passages that repeat themselves at once: "a b c a b c a b c".

A run is a stretch of words with a period, as long as it can be. Runs are found
by comparing places one period apart, on a grid so wide that every run long
enough holds a point of it; how far the two places agree gives the run (Kolpakov
and Kucherov, "Finding maximal repetitions in a word in linear time", 1999).
Agreement is read from an index over few suffixes, those at the places of a
difference cover (Burkhardt and Kaerkkaeinen, "Fast lightweight suffix array
construction and checking", 2003): within a dozen words, any two places reach
indexed suffixes together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.text import portions

# Differences of these numbers make every number modulo MODULUS.
COVER = np.array([0, 1, 3, 9])
MODULUS = 13

_SLOT = np.full(MODULUS, -1)
_SLOT[COVER] = np.arange(len(COVER))
_SHIFT = np.array([
    [min(t for t in range(MODULUS) if _SLOT[(i + t) % MODULUS] >= 0 and _SLOT[(j + t) % MODULUS] >= 0) for j in range(MODULUS)]
    for i in range(MODULUS)
])

# Pairs of places compared at once.
GRID_POINTS = 1 << 18

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class CommonWords:
    """How many words two places of a sequence have in common from there on.

    The sequence must end with a number that occurs once.
    """

    def __init__(self, words: np.ndarray):
        self._words = np.append(words, words.max() + 1 + np.arange(2 * MODULUS))
        blocks = -(-len(words) // MODULUS)
        at = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        order = np.lexsort([self._words[at + k] for k in reversed(range(MODULUS))])
        new = np.zeros(len(at), bool)
        for k in range(MODULUS):
            here = self._words[at[order] + k]
            new[1:] |= here[1:] != here[:-1]
        rank = np.empty(len(at), np.int64)
        rank[order] = np.cumsum(new)
        # Sort by twice as many words each time, until no two suffixes are equal.
        levels, step = [], len(COVER)
        while rank.max() < len(at) - 1:
            levels.append((rank, step))
            later = np.append(rank[step:], np.full(min(step, len(at)), -1))
            rank = np.unique(rank * (len(at) + 1) + later + 1, return_inverse=True)[1]
            step *= 2
        self._rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for rank, step in reversed(levels):
            same = rank[a] == rank[b]
            a[same] += step
            b[same] += step
            common += same * (step // len(COVER) * MODULUS)
        same = np.ones(len(a), bool)
        for k in range(MODULUS - 1):
            same &= self._words[at[a] + k] == self._words[at[b] + k]
            common += same
        # Least number of common words in 1, 2, 4, ... neighbours of the order.
        self._least = [common]
        while 2 << (len(self._least) - 1) <= len(common):
            half = 1 << (len(self._least) - 1)
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For places i and j, which must differ."""
        shift = _SHIFT[i % MODULUS, j % MODULUS]
        out = np.zeros(len(i), np.int64)
        open_ = np.arange(len(i))
        for k in range(MODULUS):
            ready = shift[open_] == k
            out[open_[ready]] = k + self._sampled(i[open_[ready]] + k, j[open_[ready]] + k)
            open_ = open_[~ready]
            open_ = open_[self._words[i[open_] + k] == self._words[j[open_] + k]]
            out[open_] = k + 1
        return out

    def _sampled(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = (self._rank[x // MODULUS * len(COVER) + _SLOT[x % MODULUS]] for x in (i, j))
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self._least[k][a[here]], self._least[k][b[here] - (1 << int(k))])
        return out


def _grid(begin: np.ndarray, size: np.ndarray, shortest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, periods and the spacing of their grid. In a run of period p, at
    least ``spacing`` places in a row have the word that follows p later."""
    most = size // repeats
    doc = np.repeat(np.arange(len(size)), most)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(most) - most, most) + 1
    spacing = np.maximum(shortest - period, (repeats - 1) * period)
    points = (size[doc] - period - 1) // spacing + 1
    total = np.cumsum(points)
    row = 0
    while row < len(doc):
        end = max(row + 1, int(np.searchsorted(total, total[row] - points[row] + GRID_POINTS, "right")))
        n = points[row:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        of = np.repeat(np.arange(row, end), n)
        yield begin[doc[of]] + number * spacing[of], period[of], spacing[of]
        row = end


def find_runs(words: np.ndarray, begin: np.ndarray, size: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and then period.

    ``words`` holds the numbered words of several texts; text k has ``size[k]``
    of them from ``begin[k]`` on, and then a number that occurs once.
    """
    common, found = None, []
    for place, period, spacing in _grid(begin, size, shortest, repeats):
        hit = words[place] == words[place + period]
        if not hit.any():
            continue
        common = common or CommonWords(words)
        place, period, spacing = place[hit], period[hit], spacing[hit]
        stop = place + common(place, place + period)
        # A run found from several points ends at one place.
        _, one = np.unique(stop * (len(words) + 1) + period, return_index=True)
        stop, period, spacing = stop[one], period[one], spacing[one]
        first = stop - spacing
        inside = first >= 0
        stop, period, first = stop[inside], period[inside], first[inside]
        whole = first + common(first, first + period) == stop
        stop, period, first = stop[whole], period[whole], first[whole]
        # Go back as far as the words still agree, halving the step.
        step = 1 << max(0, int(size.max(initial=1)).bit_length())
        while step:
            back = np.maximum(first - step, 0)
            agree = (back < first) & (back + common(back, back + period) == stop)
            first = np.where(agree, back, first)
            step //= 2
        found.append((first, stop + period, period))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    first, stop, period = (np.concatenate(x) for x in zip(*found))
    # Multiples of a run's period give the same stretch: keep the smallest.
    order = np.lexsort([period, stop, first])
    first, stop, period = first[order], stop[order], period[order]
    new = np.append(True, (first[1:] != first[:-1]) | (stop[1:] != stop[:-1])) if len(first) else np.zeros(0, bool)
    first, stop, period = first[new], stop[new], period[new]
    order = np.lexsort([period, first])
    return first[order], (stop - first)[order], period[order]


def periodic_runs(documents: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """doc_id, n_words, runs, collapsed: every text's runs, and the text without them.

    Words are split at spaces and the characters 0x09 to 0x0D and compared
    exactly. A run has at least ``shortest`` words and ``repeats`` periods
    (two at least); ``runs`` lists start, length and smallest period in words,
    by start and then period. ``collapsed`` has one period left of each run and
    one space between words.

    One row returns per input row, also where doc_id is null or repeated. Null
    and empty texts have no words. A text is handled whole by one task, whose
    memory grows with the longest text. Columns other than doc_id and text are
    not read. Nothing is shuffled.
    """
    if repeats < 2 or shortest < 2:
        raise ValueError("a run has at least two words and two periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, offsets, data in portions(batch.column(1)):
                texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
                size = np.array([len(t) for t in texts])
                begin = np.cumsum(size + 1) - size - 1
                words = -2 - np.arange(size.sum() + len(size))
                inside = np.ones(len(words), bool)
                inside[begin + size] = False
                flat = pa.array([w for t in texts for w in t], pa.large_binary())
                words[inside] = flat.dictionary_encode().indices.to_numpy()
                start, length, period = find_runs(words, begin, size, shortest, repeats)
                of = np.searchsorted(begin, start, "right") - 1
                cut = np.zeros(len(words) + 1, np.int64)
                np.add.at(cut, start + period, 1)
                np.add.at(cut, start + length, -1)
                kept = np.cumsum(cut) == 0
                for i in np.unique(of):
                    texts[i] = [w for w, k in zip(texts[i], kept[begin[i] :]) if k]
                lists = pa.array(np.searchsorted(of, np.arange(stop - row + 1)), pa.int32())
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begin[of], length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(size, pa.int64()), pa.ListArray.from_arrays(lists, runs),
                     pa.array([b" ".join(t).decode() for t in texts], pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RUNS)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line per text of ``periodic_runs``: doc_id, n_runs, the run with most
    periods (start, length, period, exponent_milli; of equals the first, then
    that of the smallest period; null without runs), and SHA-256 of the list
    of runs and of the collapsed text."""
    best = F.array_max(
        F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("n"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
