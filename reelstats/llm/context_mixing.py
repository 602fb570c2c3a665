"""Score texts with a language model that mixes predictions of their bits.

Text is predicted bit by bit.  For each of several context lengths, a predictor has
counted how often a bit was 0 or 1 after the same last bytes (and the same leading bits
of the current byte).  Contexts are hashed into one table of counts.  The predictions are
added up in the logistic domain with weights that depend on a gate: the longest context
seen before, how often it was seen, and the bit's place in its byte.  A last table refines
the mixed probability by how often such predictions came true.

Everything a prediction depends on lies in the last five bytes and the current one.  A
run of six bytes therefore always costs the same number of bits, and the runs with their
counts say all about the training texts:

1. Tasks count the runs of the training texts, and Spark adds them up.
2. From the runs, tasks count the bits after every hashed context.
3. Tasks learn the weights online, run by run, each from the common weights; these are then
   averaged, a few times over.  A run is predicted from counts without itself.
4. Texts are scored by adding up the costs of their runs.  Each process remembers the costs
   of runs that it has met.

The table has more places the more different runs there are, up to ``MOST_PLACES``; beyond,
contexts share places, which blurs predictions but leaves none out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import byte_table, mix, seeds, text_bytes, text_parts
from reelstats.operators.joins import materialize

# Context lengths in bytes; runs are one byte longer than the longest.
ORDERS = (0, 1, 2, 3, 4, 5)
# Places of the count table: two 4-byte counts each, held by every process.
MOST_PLACES = 1 << 23
ROUNDS = 2
_RATE = 0.1
_RUN = max(ORDERS) + 1
_END = 0xFF  # follows every text; no UTF-8 text holds it
_PRIOR = 0.05
_SEEN = 4  # classes of how often a context was seen
_STEPS = 33  # of the refining table, over log-odds from -8 to 8
_GATES = len(ORDERS) * _SEEN * 8
_LOWER = byte_table(b"", lower=True)
_CONTEXT_BITS = np.array([((1 << 8 * order) - 1) << 8 for order in ORDERS], np.uint64)
_ORDER_SEEDS = seeds(len(ORDERS), 21)
_BIT_SEED = seeds(1, 22)[0]
_BATCH = 2048
_KEPT_KEYS = 750_000  # different keys that a task adds up before it passes them on
_CHUNK_RUNS = 100_000
_ROWS = 100_000
SIDES_AT_ONCE = 1 << 21  # counts that the driver receives at once
BYTES_AT_ONCE = 512 * 1024  # text that a process counts or scores at once


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte of each text and at its end, and where each text's runs begin (with the end).

    The latest byte is the lowest one of a run.  A-Z count as lower case.
    """
    data, starts = text_bytes(texts)
    sizes = np.diff(starts)
    first = np.arange(len(sizes)) * _RUN + starts[:-1] + _RUN - 1  # each text stands behind zeros and before its end
    padded = np.zeros(len(data) + _RUN * len(sizes), np.uint64)
    padded[np.repeat(first - starts[:-1], sizes) + np.arange(len(data))] = _LOWER[data]
    padded[first + sizes] = _END
    runs = padded.copy()
    for back in range(1, _RUN):
        runs[back:] |= padded[:-back] << np.uint64(8 * back)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    return runs[np.repeat(first - begins[:-1], sizes + 1) + np.arange(begins[-1])], begins


def _contexts(runs: np.ndarray) -> np.ndarray:
    """For each run, a hash of the bytes before the last one, for every context length."""
    return mix((runs[:, None] & _CONTEXT_BITS) + _ORDER_SEEDS)


def _places(contexts: np.ndarray, runs: np.ndarray, bit: int, shift: np.uint64) -> np.ndarray:
    """For each run and context length, the place that counts its ``bit``-th bit (0 is the highest)."""
    known = ((runs & np.uint64(0xFF)) | np.uint64(0x100)) >> np.uint64(8 - bit)
    return (((contexts ^ known[:, None]) * _BIT_SEED) >> shift).astype(np.int64)


def _bit(runs: np.ndarray, bit: int) -> np.ndarray:
    return ((runs >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


class Remembered:
    """A function of 64-bit keys that keeps its latest results, each at a place given by the key's hash."""

    def __init__(self, compute: Callable[[np.ndarray], np.ndarray], bits: int = 21):
        self.compute, self.shift = compute, np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, np.iinfo(np.uint64).max), np.zeros(1 << bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = ((keys * _BIT_SEED) >> self.shift).astype(np.int64)
        values, new = self.values[at], np.flatnonzero(self.keys[at] != keys)
        if len(new):
            missing = np.unique(keys[new])
            found = self.compute(missing)
            values[new] = found[np.searchsorted(missing, keys[new])]
            self.keys[at[new]], self.values[at[new]] = keys[new], values[new]
        return values


@dataclass
class Mixer:
    """``counts`` has a row of zeros and ones per place; ``weights`` one per gate and context length."""

    counts: np.ndarray
    weights: np.ndarray
    refining: np.ndarray

    @cached_property
    def cost(self) -> Remembered:
        return Remembered(self.bits)

    @property
    def shift(self) -> np.uint64:
        return np.uint64(64 - (len(self.counts).bit_length() - 1))

    def inputs(self, contexts: np.ndarray, runs: np.ndarray, bit: int, left_out: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The predictors' log-odds of a 1, and the gate; with ``left_out``, as if each run had occurred once less."""
        counts = self.counts.take(_places(contexts, runs, bit, self.shift), axis=0)
        zeros, ones = counts[:, :, 0], counts[:, :, 1]
        if left_out:
            own = _bit(runs, bit).astype(np.float32)[:, None]
            zeros, ones = np.maximum(zeros - (1 - own), 0), np.maximum(ones - own, 0)
        odds = np.log((ones + np.float32(_PRIOR)) / (zeros + np.float32(_PRIOR)))
        total = zeros + ones
        # A context was seen only if all shorter ones were.
        longest = np.maximum((total > 0) @ np.ones(len(ORDERS), np.float32) - 1, 0).astype(np.int64)
        times = total.ravel().take(np.arange(len(runs)) * len(ORDERS) + longest)
        seen = np.minimum(np.log2(np.maximum(times, 1)), _SEEN - 1).astype(np.int64)
        return odds, (longest * _SEEN + seen) * 8 + bit

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Log-odds of a 1 by all predictors together."""
        return np.einsum("ij,ij->i", odds, self.weights.take(gate, axis=0))

    def refined(self, mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Chances of a 1: the mean of the mixed prediction and of what became of such predictions."""
        at = np.clip((mixed + 8) * ((_STEPS - 1) / 16), 0, _STEPS - 1.001)
        low = at.astype(np.int64)
        share = at - low
        known = self.refining[gate, low] * (1 - share) + self.refining[gate, low + 1] * share
        return np.clip((_chance(mixed) + known) / 2, 1e-6, 1 - 1e-6)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """How many bits the last byte of each run costs after the others."""
        total = np.zeros(len(runs))
        for begin in range(0, len(runs), _BATCH):
            some = runs[begin : begin + _BATCH]
            contexts = _contexts(some)
            for bit in range(8):
                odds, gate = self.inputs(contexts, some, bit)
                chance = self.refined(self.mixed(odds, gate), gate)
                total[begin : begin + _BATCH] -= np.log2(np.where(_bit(some, bit) == 1, chance, 1 - chance))
        return total

    def learn(self, runs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Adapt the weights online; returns how many bits each gate decided."""
        decided = np.zeros(_GATES)
        for begin in range(0, len(runs), _BATCH):
            some, n = runs[begin : begin + _BATCH], times[begin : begin + _BATCH].astype(float)
            contexts = _contexts(some)
            for bit in range(8):
                odds, gate = self.inputs(contexts, some, bit, left_out=True)
                error = n * (_bit(some, bit) - _chance(self.mixed(odds, gate)))
                mass = np.bincount(gate, n, _GATES)
                decided += mass
                for i in range(len(ORDERS)):
                    self.weights[:, i] += _RATE * np.bincount(gate, error * odds[:, i], _GATES) / np.maximum(mass, 1)
        return decided

    def outcomes(self, runs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Per gate and step of the mixed prediction: how many bits there were, and how many of them 1."""
        found = np.zeros((2, _GATES * _STEPS))
        for begin in range(0, len(runs), _BATCH):
            some, n = runs[begin : begin + _BATCH], times[begin : begin + _BATCH].astype(float)
            contexts = _contexts(some)
            for bit in range(8):
                odds, gate = self.inputs(contexts, some, bit, left_out=True)
                mixed = self.mixed(odds, gate)
                at = gate * _STEPS + np.clip(np.rint((mixed + 8) * ((_STEPS - 1) / 16)), 0, _STEPS - 1).astype(np.int64)
                found += np.bincount(at, n, _GATES * _STEPS), np.bincount(at, n * _bit(some, bit), _GATES * _STEPS)
        return found


class SharedCounts:
    """The table of counts as sent to every process, with the latest mixer made from it there."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.latest = counts, None

    def mixer(self, weights: np.ndarray, refining: np.ndarray) -> Mixer:
        if self.latest is None or not np.array_equal(self.latest.weights, weights):
            self.latest = Mixer(self.counts, weights, refining)
        return self.latest


@dataclass(frozen=True)
class BitModel:
    """A fitted model; the large table is sent once, with ``shared``."""

    shared: Broadcast[SharedCounts]
    weights: np.ndarray
    refining: np.ndarray

    @property
    def mixer(self) -> Mixer:
        return self.shared.value.mixer(self.weights, self.refining)


def refining_table(outcomes: np.ndarray) -> np.ndarray:
    """Share of ones per gate and step, drawn towards the prediction itself where few bits fell."""
    usual = _chance(np.linspace(-8, 8, _STEPS))[None, :]
    n, ones = outcomes.reshape(2, _GATES, _STEPS)
    return (ones + 20 * usual) / (n + 20)


def counted_keys(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Rows ``(key, n)``: how often each 64-bit key occurs that ``keys_of`` finds in the texts of the first column."""

    def merged(kept: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(column) for column in zip(*kept))
        kept.clear()  # millions of keys would stay in memory twice
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[begins], np.add.reduceat(n, begins) if len(begins) else n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            for part in text_parts(batch.column(0), BYTES_AT_ONCE):
                kept.append(np.unique(keys_of(part), return_counts=True))
                if sum(len(k) for k, _ in kept[1:]) > max(_KEPT_KEYS, len(kept[0][0])):
                    kept = [merged(kept)]
                    if len(kept[0][0]) > _KEPT_KEYS:
                        yield from rows(*kept.pop())
                        kept = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        yield from rows(*merged(kept))

    def rows(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(keys), _ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + _ROWS].view(np.int64)), pa.array(n[at : at + _ROWS])], ["key", "n"])

    # Tasks have added up their keys already, so Spark needn't hold them once more before the shuffle.
    return texts.mapInArrow(count, "key bigint, n bigint").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def _run_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and how often they occur, many at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= _CHUNK_RUNS:
            yield _run_columns(kept)
            kept = []
    if kept:
        yield _run_columns(kept)


def _run_columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    order = np.random.default_rng(len(table)).permutation(len(table))
    runs, times = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    by_run = np.argsort(runs)[order]  # the same order whatever way the rows came
    return runs[by_run], times[by_run]


def _bit_counts(runs: DataFrame, places: int) -> np.ndarray:
    """Zeros and ones counted at each place of the table."""
    shift = np.uint64(64 - (places.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, times in _run_chunks(batches):
            contexts = _contexts(some)
            for i in range(len(ORDERS)):  # one context length at a time keeps the arrays small
                sides = np.concatenate([_places(contexts[:, i : i + 1], some, bit, shift)[:, 0] * 2 + _bit(some, bit) for bit in range(8)])
                found, at = np.unique(sides, return_inverse=True)
                n = np.bincount(at, np.tile(times, 8))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n)], ["side", "n"])

    counts = np.zeros(2 * places, np.float32)
    summed = materialize(runs.mapInArrow(count, "side int, n double").groupBy("side").agg(F.sum("n").cast("float").alias("n")))
    for begin in range(0, len(counts), SIDES_AT_ONCE):  # the driver holds few rows beside the table
        for batch in summed.where(F.col("side").between(begin, begin + SIDES_AT_ONCE - 1)).toArrow().to_batches():
            counts[batch["side"].to_numpy()] = batch["n"].to_numpy()
    return counts.reshape(places, 2)


def fit_bits(texts: DataFrame) -> BitModel:
    """The model of all texts in the first column of ``texts``; null counts as empty."""
    runs = materialize(counted_keys(texts, lambda part: byte_runs(part)[0]))
    places = 1 << int(np.clip(np.ceil(np.log2(6 * max(runs.count(), 1))), 12, np.log2(MOST_PLACES)))
    spark = runs.sparkSession
    shared = spark.sparkContext.broadcast(SharedCounts(_bit_counts(runs, places)))
    weights = np.full((_GATES, len(ORDERS)), 0.3)
    refining = refining_table(np.zeros((2, _GATES * _STEPS)))

    def over_tasks(work: Callable[[Mixer, np.ndarray, np.ndarray], np.ndarray], start: np.ndarray, size: int) -> np.ndarray:
        """The sum over all tasks of what ``work`` gives last for a model that starts from the common weights."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, total = Mixer(shared.value.counts, start.copy(), refining), np.zeros(size)
            for some, times in _run_chunks(batches):
                total += work(model, some, times).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "value"])

        summed = runs.mapInArrow(run, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value")).toArrow()
        return summed.sort_by("i")["value"].to_numpy() if len(summed) else np.zeros(size)

    def learn(model: Mixer, some: np.ndarray, times: np.ndarray) -> np.ndarray:
        decided = model.learn(some, times)
        return np.column_stack([decided, decided[:, None] * model.weights])

    for _ in range(ROUNDS):
        learned = over_tasks(learn, weights, _GATES * (1 + len(ORDERS))).reshape(_GATES, -1)
        weights = np.where(learned[:, :1] > 0, learned[:, 1:] / np.maximum(learned[:, :1], 1), weights)
    refining = refining_table(over_tasks(lambda model, some, times: model.outcomes(some, times), weights, 2 * _GATES * _STEPS))
    return BitModel(shared, weights, refining)


def with_text_bits(docs: DataFrame, model: BitModel) -> DataFrame:
    """``docs`` with a column ``text_bits`` (replaced if present): the bits that ``text`` and its end cost.

    A null text costs as much as an empty one.  A-Z count as lower case.  Every text has a
    finite cost, whatever its bytes.
    """
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cost = model.mixer.cost
        for texts in batches:
            bits = [np.zeros(0)]
            for part in text_parts(texts, BYTES_AT_ONCE):
                runs, begins = byte_runs(part)
                bits.append(np.add.reduceat(cost(runs), begins[:-1]))
            yield pa.array(np.concatenate(bits))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn("text_bits", F.arrow_udf(score, "double")("text"))
