"""Tell the language of texts with character language models.

One interpolated Kneser-Ney model per language predicts each character from the
three before it.  A text goes to the language whose model needs the fewest bits
per character.  If even that model needs more than texts of its language do, the
language is rejected as unknown; the limit is calibrated on all training texts.

Counts cover all training texts.  Each task adds up its own, so what is shuffled
depends on the number of distinct character sequences.  The model keeps them all.
While it is small it is sent to every task.  A larger one is split by the middle
two characters of the sequences: those decide which longer sequences and contexts
a score needs, so each part scores its own share of every text, and the shares
are added up.  All languages share one sorted array of sequence codes per
order, beside a matrix with a column of log probabilities for each language, so
one binary search serves every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import text_parts
from reelstats.operators.joins import materialize

ORDER = 4
# Sequences times languages in a model, or in one part of it, and sequences of texts that one task scores with a part.
PART_CELLS = 20_000_000
CHUNK_SEQUENCES = 4_000_000
MOST_LANGUAGES = 200
# Share of a language's training texts that its rejection limit accepts.
ACCEPTED = 0.995
UNKNOWN = "und"
RESULT = "struct<name: string, nearest: string, bits: double, score: double>"

_BITS = np.uint64(16)
_DISCOUNT = 0.75
_ALPHABET = 1 << 16
_SPACE = 32


def _letter_table() -> np.ndarray:
    table = np.full(_ALPHABET, _SPACE, np.uint16)
    for code in range(_ALPHABET):
        if chr(code).isalpha():
            table[code] = code
    return table


class _Letters:
    """Letters map to themselves and all other characters to a space; built once in each process."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = _letter_table()
        return cls.table


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of the four characters ending at each position, where texts start, and whether they hold a letter.

    Letters beyond the basic plane are folded into its private use area.
    """
    lowered = [(t or "").lower() for t in texts]
    padding = " " * (ORDER - 1)
    codes = np.frombuffer((padding + padding.join(lowered)).encode("utf-32-le", "replace"), "<u4")
    wide = codes >= _ALPHABET
    letters = _Letters.get()[np.where(wide, _SPACE, codes)]
    if wide.any():
        alphabetic = np.array([chr(c).isalpha() for c in codes[wide].tolist()])
        letters[wide] = np.where(alphabetic, 0xE000 + codes[wide] % 0x1900, _SPACE)
    x = letters.astype(np.uint64)
    packed = x[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        packed |= x[ORDER - 1 - back : len(x) - back] << (_BITS * np.uint64(back))
    lengths = np.array([len(t) for t in lowered], np.int64)
    start = np.append(0, np.cumsum(lengths + ORDER - 1))
    inside = np.repeat(start[:-1] - np.append(0, np.cumsum(lengths))[:-1], lengths) + np.arange(lengths.sum())
    ends = np.append(0, np.cumsum(lengths))
    has_letter = np.diff(np.append(0, np.cumsum(x[ORDER - 1 :][inside] != _SPACE))[ends]) > 0
    return packed[inside], ends, has_letter


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate(codes), return_inverse=True)
    return keys, np.bincount(place, np.concatenate(counts), minlength=len(keys)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character sequences of the task's texts by language."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def counted(language: str) -> pa.RecordBatch:
        codes, counts = held.pop(language)
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(codes)), pa.array(codes.view(np.int64)), pa.array(counts)], ["lang", "code", "n"]
        )

    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        at = 0
        for part in text_parts(batch.column("text")):
            own, at = languages[at : at + len(part)], at + len(part)
            texts = part.to_pylist()
            for language in set(own.tolist()):
                codes, _, _ = _sequences([t for t, l in zip(texts, own) if l == language])
                new = np.unique(codes, return_counts=True)
                old = held.get(language)
                held[language] = _merged([old[0], new[0]], [old[1], new[1]]) if old else new
                if len(held[language][0]) > 2_000_000:
                    yield counted(language)
    for language in list(held):
        yield counted(language)


@dataclass
class LanguageModels:
    """``codes[n]``: sorted sequences of n characters; ``scores[n]``: their log probability in each language.

    ``contexts[n]`` and ``backoff[n]`` hold the weight that sequences of n
    characters leave to shorter ones after each context.
    """

    languages: list[str]
    codes: dict[int, np.ndarray]
    scores: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    backoff: dict[int, np.ndarray]
    limits: np.ndarray | None = None

    def log_probability(self, codes: np.ndarray, n: int = ORDER) -> np.ndarray:
        """One row per sequence, one column per language."""
        if n == 0:
            return np.full((len(codes), len(self.languages)), -np.log(_ALPHABET), np.float32)
        at, found = _search(self.codes[n], codes)
        out = self.scores[n][at] if len(self.scores[n]) else np.zeros((len(codes), len(self.languages)), np.float32)
        if not found.all():
            rest = codes[~found]
            shorter = self.log_probability(rest & ((np.uint64(1) << (_BITS * np.uint64(n - 1))) - np.uint64(1)), n - 1)
            out[~found] = shorter + self._left(rest >> _BITS, n)
        return out

    def _left(self, contexts: np.ndarray, n: int) -> np.ndarray:
        at, known = _search(self.contexts[n], contexts)
        if not len(self.contexts[n]):
            return np.zeros((len(contexts), len(self.languages)), np.float32)
        return np.where(known[:, None], self.backoff[n][at], 0)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and whether the text holds a letter."""
        codes, ends, has_letter = _sequences(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        filled = np.diff(ends) > 0
        if len(codes):
            sums[filled] = np.add.reduceat(self.log_probability(codes), ends[:-1][filled], axis=0, dtype=np.float64)
        return -sums / np.log(2) / np.maximum(np.diff(ends), 1)[:, None], has_letter


def _search(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class SplitModels:
    """Models too large for one task: ``short`` has sequences of one and two characters, ``counts`` the longest ones.

    ``counts(part, lang, code, n)`` is dealt into ``parts`` by the middle characters.
    """

    short: LanguageModels
    counts: DataFrame
    parts: int
    limits: np.ndarray | None = None

    @property
    def languages(self) -> list[str]:
        return self.short.languages


def build_models(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER,
                 short: LanguageModels | None = None) -> LanguageModels:
    """Models from each language's sorted codes of ``order`` characters and their counts.

    Orders below the highest count in how many different contexts a sequence
    occurs, as Kneser-Ney smoothing asks.  Those that ``short`` has are taken from it.
    """
    languages = short.languages if short else sorted(counts)
    lowest = max(short.codes) + 1 if short else 1
    models = LanguageModels(languages, {}, {}, {}, {})
    if short:
        models = LanguageModels(languages, *map(dict, (short.codes, short.scores, short.contexts, short.backoff)))
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    levels: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {order: [counts.get(l, nothing) for l in languages]}
    for n in range(order - 1, lowest - 1, -1):
        mask = (np.uint64(1) << (_BITS * np.uint64(n))) - np.uint64(1)
        levels[n] = [np.unique(codes & mask, return_counts=True) for codes, _ in levels[n + 1]]
    for n in range(lowest, order + 1):
        union = np.unique(np.concatenate([codes for codes, _ in levels[n]]))
        contexts = np.unique(union >> _BITS)
        backoff = np.zeros((len(contexts), len(languages)), np.float32)
        found = np.zeros((len(union), len(languages)))
        for column, (codes, number) in enumerate(levels[n]):
            own, place = np.unique(codes >> _BITS, return_inverse=True)
            total, kinds = np.bincount(place, number), np.bincount(place)
            backoff[np.searchsorted(contexts, own), column] = np.log(_DISCOUNT * kinds / total)
            found[np.searchsorted(union, codes), column] = (number - _DISCOUNT) / total[place]
        models.contexts[n], models.backoff[n] = contexts, backoff
        mask = (np.uint64(1) << (_BITS * np.uint64(n - 1))) - np.uint64(1)
        shorter = models.log_probability(union & mask, n - 1) + models._left(union >> _BITS, n)
        models.codes[n], models.scores[n] = union, np.log(found + np.exp(shorter)).astype(np.float32)
    return models


def _by_language(table: pa.Table) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Sorted codes and their counts for each language of ``table(lang, code, n)``."""
    names = table["lang"].combine_chunks().dictionary_encode()
    own, codes, numbers = names.indices.to_numpy(), table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()
    counts = {}
    for i, language in enumerate(names.dictionary.to_pylist()):
        mine = np.flatnonzero(own == i)
        mine = mine[np.argsort(codes[mine])]
        counts[language] = codes[mine], numbers[mine]
    return counts


def _split(totals: DataFrame, parts: int) -> SplitModels:
    last = lambda n: F.col("code").bitwiseAND(F.lit((1 << 16 * n) - 1)).alias("code")
    pairs = totals.select("lang", last(3)).distinct().groupBy("lang", last(2)).agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.shiftrightunsigned("code", 16).bitwiseAND(F.lit((1 << 32) - 1)), F.lit(parts)).cast("int")
    return SplitModels(build_models(_by_language(pairs.toArrow()), 2), totals.withColumn("part", part), parts)


def fit_languages(docs: DataFrame, part_cells: int = PART_CELLS) -> LanguageModels | SplitModels | None:
    """Models of every language in ``docs(text, lang)``; rows without a language are left out.

    None if no row has one.  More than ``MOST_LANGUAGES`` languages raise an error.
    """
    labelled = docs.where("lang is not null").select("text", "lang")
    counted = labelled.mapInArrow(_count, "lang string, code bigint, n bigint")
    totals = materialize(counted.groupBy("lang", "code").agg(F.sum("n").alias("n")))
    languages = [r.lang for r in totals.select("lang").distinct().collect()]
    if not languages:
        return None
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; at most {MOST_LANGUAGES} models are sent to the tasks")
    distinct = totals.agg(F.approx_count_distinct("code")).first()[0]
    parts = -(-distinct * len(languages) // part_cells)
    models = _split(totals, parts) if parts > 1 else build_models(_by_language(totals.toArrow()))

    scored = identify(labelled, models)
    limits = dict(
        scored.where("language.nearest = lang").groupBy("lang")
        .agg(F.percentile_approx("language.bits", ACCEPTED)).collect()
    )
    models.limits = np.array([limits.get(l, np.inf) for l in models.languages])
    return models


def _verdicts(models: LanguageModels | SplitModels | None, entropy: np.ndarray, known: np.ndarray) -> pa.StructArray:
    best, lowest = entropy.argmin(axis=1), entropy.min(axis=1)
    chance = 1 / np.exp2(-8 * (entropy - lowest[:, None])).sum(axis=1)
    nearest = [models.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), known.tolist())]
    fits = known if models is None or models.limits is None else known & (lowest <= models.limits[best])
    name = [language if ok else UNKNOWN for language, ok in zip(nearest, fits.tolist())]
    return pa.StructArray.from_arrays(
        [pa.array(name, pa.string()), pa.array(nearest, pa.string()), pa.array(np.where(known, lowest, 0.0)),
         pa.array(np.where(known, chance, 0.0))], ["name", "nearest", "bits", "score"])


def _identify_by_parts(docs: DataFrame, models: SplitModels) -> DataFrame:
    """As ``identify``, with texts' sequences sent to the parts of the model that score them."""
    context, parts, n_languages = docs.sparkSession.sparkContext, models.parts, len(models.languages)
    short = context.broadcast(models.short)
    stored = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column("key").to_numpy(), 0
            for texts in text_parts(batch.column("text")):
                own, at = keys[at : at + len(texts)], at + len(texts)
                codes, ends, _ = _sequences(texts.to_pylist())
                text = np.repeat(np.arange(len(own)), np.diff(ends))
                part = (codes >> _BITS & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
                order = np.lexsort((part, text))
                text, part = text[order], part[order]
                new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (part[1:] != part[:-1]))) if len(codes) else text
                lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(codes)), pa.int32()), pa.array(codes[order].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(own[text[new]]), pa.array(part[new].astype(np.int32)), lists], ["key", "part", "codes"])

    dealt = materialize(stored.select("key", "row.text").mapInArrow(deal, "key bigint, part int, codes array<bigint>"))
    chunks = F.broadcast(dealt.groupBy("part").agg(F.ceil(F.sum(F.size("codes")) / CHUNK_SEQUENCES).cast("int").alias("chunks")))
    asked = dealt.join(chunks, "part").withColumn("chunk", F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int"))
    entries = models.counts.join(chunks, "part").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        model, sums, letters = build_models(_by_language(counts), short=short.value), [], []
        for codes in texts["codes"]:
            codes = codes.values.to_numpy().view(np.uint64)
            sums.append(model.log_probability(codes).sum(axis=0, dtype=np.float64))
            letters.append(int((codes & np.uint64(_ALPHABET - 1) != _SPACE).sum()))
        return pa.table({"key": texts["key"], "sums": pa.array(sums, pa.list_(pa.float64())),
                         "n": pa.array([len(c) for c in texts["codes"]], pa.int64()), "letters": pa.array(letters, pa.int64())})

    shares = asked.select("part", "chunk", "key", "codes").groupBy("part", "chunk").cogroup(
        entries.select("part", "chunk", "lang", "code", "n").groupBy("part", "chunk")
    ).applyInArrow(score, "key bigint, sums array<double>, n bigint, letters bigint")
    whole = shares.groupBy("key").agg(
        F.array(*[-F.sum(F.get("sums", F.lit(i))) / F.sum("n") / np.log(2).item() for i in range(n_languages)]).alias("entropy"),
        F.sum("letters").alias("letters"))
    told = context.broadcast(LanguageModels(models.languages, {}, {}, {}, {}, models.limits))

    def tell(entropy: pa.Array, letters: pa.Array) -> pa.Array:
        return _verdicts(told.value, entropy.flatten().to_numpy().reshape(-1, n_languages), letters.to_numpy() > 0)

    # Texts without characters have no share.
    filled = stored.join(whole, "key", "left").select(
        "row", F.coalesce("entropy", F.array_repeat(F.lit(0.0), n_languages)).alias("entropy"),
        F.coalesce("letters", F.lit(0).cast("bigint")).alias("letters"))
    language = F.arrow_udf(tell, RESULT)("entropy", "letters")
    return filled.select(F.col("row").withField("language", language).alias("row")).select("row.*")


def identify(docs: DataFrame, models: LanguageModels | SplitModels | None) -> DataFrame:
    """``docs`` with a struct column ``language`` (replaced if present).

    ``nearest`` is the language whose model fits best, ``bits`` what it needs
    per character, and ``score`` its probability against the other languages
    for about a word of such text.  ``name`` is the same language, or ``und`` if
    it is rejected.  Texts that are null or hold no letter are ``und`` with
    score 0.  Of equally good languages the first by name wins.
    """
    if isinstance(models, SplitModels):
        return _identify_by_parts(docs, models)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def tell(texts: pa.Array) -> pa.Array:
        models, told = shared.value, []
        for part in text_parts(texts):
            if models is None:
                told.append(_verdicts(None, np.zeros((len(part), 1)), np.zeros(len(part), bool)))
            else:
                told.append(_verdicts(models, *models.entropies(part.to_pylist())))
        return pa.concat_arrays(told) if told else _verdicts(None, np.zeros((0, 1)), np.zeros(0, bool))

    return docs.withColumn("language", F.arrow_udf(tell, RESULT).asNondeterministic()("text"))
