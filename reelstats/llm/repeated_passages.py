"""Remove passages that already occur earlier in the corpus, word for word.

A window is ``WINDOW`` consecutive words of one document.  Every word is
removed that lies in a window whose words also start at an earlier place: in a
document with a smaller doc_id, or further up in the same document.

Windows overlap almost entirely, so they are found through short phrases.  In
each window the phrase with the smallest hash stands for it; equal windows pick
the same phrase, and neighbouring windows mostly share theirs.

1. Phrases picked in more than one place are confirmed as recurring by a count.
2. The recurring phrases of a run of documents are compiled into one
   Aho-Corasick automaton, through which these documents are streamed once to
   locate every occurrence.  Words are the automaton's letters.  Each shard holds
   the phrases of its own documents only, so neither the automata nor the number
   of passes grow with the corpus.
3. Windows standing on a located phrase are compared across the corpus.  The
   smallest place of each keeps its words, all others lose them.

A passage that millions of documents share is combined before every shuffle.
"""

from __future__ import annotations

from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import AS_WRITTEN, Words, find_words, run_hashes, run_starts, text_bytes, text_parts
from reelstats.operators.joins import broadcast_if_small, materialize

WINDOW = 20
PHRASE = 8
_POSITION_BITS = np.uint64(28)  # longest text: 268 million words
_LETTERS = 1_110_000  # code points below the surrogates and above them


def _standing_phrase(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window, and start of the phrase that stands for it."""
    starts = run_starts(words.first, WINDOW)
    phrases = run_hashes(words.hashes, PHRASE)
    at = np.arange(len(phrases), dtype=np.uint64)
    ranked = (phrases >> _POSITION_BITS << _POSITION_BITS) | at  # equal phrases: the leftmost
    span, reach = WINDOW - PHRASE + 1, 1
    while reach < span:  # smallest of the next `reach` phrases
        step = min(reach, span - reach)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        reach += step
    mask = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    return starts, (ranked[starts] & mask).astype(np.int64) if len(starts) else starts


def _phrases(texts: pa.Array) -> pa.Array:
    """The places and hashes of the phrases that stand for a window of each text."""
    offsets, places, hashes = [np.zeros(1, np.int64)], [], []
    for part in text_parts(texts):
        words = find_words(part, AS_WRITTEN)
        chosen = np.unique(_standing_phrase(words)[1])
        ends = np.searchsorted(chosen, words.first[1:])
        offsets.append(ends + offsets[-1][-1])
        places.append(chosen - np.repeat(words.first[:-1], np.diff(ends, prepend=0)))
        hashes.append(run_hashes(words.hashes, PHRASE)[chosen])
    values = pa.StructArray.from_arrays(
        [pa.array(_joined(places, np.int64).astype(np.int32)), pa.array(_joined(hashes, np.uint64).view(np.int64))],
        ["place", "phrase"],
    )
    return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), values)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _lists(values: pa.Array) -> list[np.ndarray]:
    return [np.zeros(0, np.int64) if v.values is None else v.values.to_numpy().astype(np.int64) for v in values]


def _letters(words: Words) -> str:
    """The words as a string with one character each."""
    codes = (words.hashes % np.uint64(_LETTERS)).astype(np.uint32) + 1
    codes[codes >= 0xD800] += 0x800
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def _recurring_windows(words: Words, places: list[np.ndarray]) -> np.ndarray:
    """Starts of the windows that stand on a recurring phrase, located with an automaton of these texts."""
    known = [p[p + PHRASE <= n] + first for p, n, first in zip(places, words.counts.tolist(), words.first.tolist())]
    known = _joined(known, np.int64)
    if not len(known):
        return known
    letters = _letters(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for at in known.tolist():
        automaton.add_word(letters[at : at + PHRASE], 1)
    automaton.make_automaton()
    located = np.zeros(len(letters), dtype=bool)
    located[[end - PHRASE + 1 for end, _ in automaton.iter(letters)]] = True
    starts, standing = _standing_phrase(words)
    return starts[located[standing]]


def _windows(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Start and hash of each text's windows that stand on a recurring phrase."""
    offsets, starts, hashes, done = [np.zeros(1, np.int64)], [], [], 0
    for part in text_parts(texts):
        words = find_words(part, AS_WRITTEN)
        found = _recurring_windows(words, _lists(places.slice(done, len(part))))
        ends = np.searchsorted(found, words.first[1:])
        offsets.append(ends + offsets[-1][-1])
        starts.append(found - np.repeat(words.first[:-1], np.diff(ends, prepend=0)))
        hashes.append(run_hashes(words.hashes, WINDOW)[found])
        done += len(part)
    values = pa.StructArray.from_arrays(
        [pa.array(_joined(starts, np.int64).astype(np.int32)), pa.array(_joined(hashes, np.uint64).view(np.int64))],
        ["start", "window"],
    )
    return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), values)


def _gone(words: Words, places: list[np.ndarray], firsts: list[np.ndarray]) -> np.ndarray:
    """Which words lie in a window that starts earlier elsewhere."""
    later = np.setdiff1d(
        _recurring_windows(words, places),
        _joined([f + at for f, at in zip(firsts, words.first.tolist())], np.int64),
    )
    edge = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edge, later, 1)
    np.add.at(edge, later + WINDOW, -1)
    return np.cumsum(edge)[:-1] > 0


def _cleaned(with_text: bool):
    """Per text: its words, the removed ones, and a digest of the kept words or the text without the removed ones."""

    def clean(texts: pa.Array, places: pa.Array, firsts: pa.Array) -> pa.Array:
        counts, removed, kept, done = [], [], [], 0
        for part in text_parts(texts):
            known = _lists(places.slice(done, len(part)))
            first = _lists(firsts.slice(done, len(part)))
            done += len(part)
            data, limits = text_bytes(part)
            data, limits = data.tobytes(), limits.tolist()
            # Texts without a recurring phrase lose nothing and needn't be hashed.
            some = [t for t, p in enumerate(known) if len(p)]
            words = find_words(part.take(pa.array(some, pa.int64())), AS_WRITTEN)
            gone = _gone(words, [known[t] for t in some], [first[t] for t in some])
            touched = {t: (i, a, b) for i, (t, a, b) in enumerate(zip(some, words.first[:-1].tolist(), words.first[1:].tolist()))}
            for t in range(len(part)):
                text = data[limits[t] : limits[t + 1]]
                own = text.split()
                i, a, b = touched.get(t, (0, 0, 0))
                n_gone = int(gone[a:b].sum())
                counts.append(len(own))
                removed.append(n_gone)
                if with_text:
                    kept.append(_without(text, words.start[a:b] - words.text_start[i], gone[a:b]) if n_gone else text)
                else:
                    stays = [w for w, g in zip(own, gone[a:b].tolist()) if not g] if n_gone else own
                    kept.append(sha256(b" ".join(stays)).hexdigest())
        kept = pa.array(kept, pa.binary()).cast(pa.string()) if with_text else pa.array(kept, pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), kept], ["n_words", "n_removed", "kept"]
        )

    return clean


def _without(text: bytes, start: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without its removed words and the white space that follows each; other bytes stay as they are."""
    limits = np.append(start, len(text))
    changes = np.flatnonzero(np.diff(gone, prepend=True, append=True)).tolist()
    return b"".join(text[limits[a] : limits[b]] for a, b in zip(changes[::2], changes[1::2]))


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _with_removals(docs: DataFrame, with_text: bool) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, and what stays of its text as the struct ``clean``."""
    keyed = docs.select("doc_id", "text", _key().alias("key"))
    found = F.arrow_udf(_phrases, "array<struct<place: int, phrase: bigint>>")
    picked = keyed.select("key", F.explode(found("text")).alias("p")).select("key", "p.*")
    # Stored before the join, so that Spark can split the places of a very common phrase.
    recurring = broadcast_if_small(picked.groupBy("phrase").count().where("count > 1").select("phrase"))
    places = broadcast_if_small(
        picked.join(recurring, "phrase", "left_semi").groupBy("key").agg(F.collect_set("place").alias("places"))
    )

    located = F.arrow_udf(_windows, "array<struct<start: int, window: bigint>>")
    windows = keyed.join(places, "key").select("doc_id", "key", F.explode(located("text", "places")).alias("w"))
    firsts = broadcast_if_small(
        windows.groupBy("w.window").agg(F.min(F.struct("doc_id", "w.start", "key")).alias("f"))
        .groupBy("f.key").agg(F.collect_set("f.start").alias("firsts"))
    )
    result = "struct<n_words: bigint, n_removed: bigint, kept: string>"
    clean = F.arrow_udf(_cleaned(with_text), result).asNondeterministic()
    return (
        docs.select(F.struct("*").alias("row"), _key().alias("key"))
        .join(places, "key", "left").join(firsts, "key", "left")
        .select("row", clean("row.text", "places", "firsts").alias("clean"))
    )


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """One row ``(doc_id, n_words, n_removed, kept_sha256)`` per row of ``docs(doc_id, text, ...)``.

    ``kept_sha256`` is the SHA-256 of the kept words joined by single spaces.
    A null or empty text has no words.  Null doc_ids count as smaller than all
    others.  Rows repeated exactly are one document.  An empty table gives an
    empty result; further columns are not read.
    """
    cleaned = _with_removals(docs.select("doc_id", "text"), with_text=False)
    return cleaned.select("row.doc_id", "clean.n_words", "clean.n_removed", F.col("clean.kept").alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents of which nothing is left go.

    Documents that lose no word keep their text unchanged, null and empty ones
    included.  The other columns stay as they are.
    """
    cleaned = _with_removals(docs, with_text=True).where("clean.n_removed = 0 or clean.n_removed < clean.n_words")
    text = F.when(F.col("clean.n_removed") > 0, F.col("clean.kept")).otherwise(F.col("row.text"))
    return cleaned.select(F.col("row").withField("text", text).alias("row")).select("row.*")
