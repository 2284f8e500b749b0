"""Languages of mixed texts: scripts narrow the candidates, then Viterbi labels the words span by span."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import find_words, slices, text_bytes

UNKNOWN = "und"
TRIGRAMS = 1 << 16
#: Texts per language that the model is learned from, at most.
TRAINING_TEXTS = 3_000
SWITCH_PENALTY = 8.0

#: First UTF-8 bytes of each script's letters: Latin, Greek, Cyrillic, Armenian to Thaana, Indic and South-East Asian,
#: Georgian to Khmer, kana and CJK, Hangul.
_SCRIPT_RANGES = [(0xC3, 0xCA, 0), (0xCD, 0xCF, 1), (0xD0, 0xD4, 2), (0xD5, 0xDE, 3), (0xE0, 0xE0, 4), (0xE1, 0xE1, 5), (0xE3, 0xE9, 6), (0xEA, 0xED, 7)]
_N_SCRIPTS = 8
_SCRIPT = np.zeros(256, np.int8)
for _low, _high, _script in _SCRIPT_RANGES:
    _SCRIPT[_low : _high + 1] = _script
#: ASCII letters in lower case; other marks and digits count as one, so that they tell nothing about the language.
_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[128:] = np.arange(128, 256)
for _letter in range(ord("a"), ord("z") + 1):
    _FOLD[[_letter, _letter - 32]] = _letter


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of byte trigrams, and the scripts that each language writes."""

    languages: list[str]
    trigrams: np.ndarray  # TRIGRAMS x languages
    scripts: np.ndarray  # scripts x languages, True where the language uses the script


def _trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes around each byte."""
    folded = _FOLD[data].astype(np.uint32)
    around = np.pad(folded, 1, constant_values=ord(" "))
    key = (around[:-2] << 16 | around[1:-1] << 8 | around[2:]) * np.uint32(2654435761)
    return key >> np.uint32(16)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            languages = part.column("lang").dictionary_encode()
            data, offsets = text_bytes(part.column("text"))
            owner = np.repeat(languages.indices.to_numpy().astype(np.int64), np.diff(offsets))
            names = languages.dictionary.to_pylist()
            for kind, size, value in (("trigram", TRIGRAMS, _trigram_buckets(data)), ("script", _N_SCRIPTS, _SCRIPT[data])):
                counts = np.bincount(owner * size + value, minlength=len(names) * size)
                at = np.flatnonzero(counts)
                yield pa.record_batch(
                    [pa.array(np.array(names, object)[at // size], pa.string()), pa.array([kind] * len(at), pa.string()), pa.array(at % size), pa.array(counts[at])],
                    ["lang", "kind", "bucket", "n"],
                )


def learn(docs: DataFrame, max_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the rows' text and lang; rows without either are left out.

    At most about max_texts texts of each language are read, chosen by a hash of the text. An empty table gives a
    model without languages, which answers "und".
    """
    known = docs.select("text", "lang").dropna()
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((TRIGRAMS, 0)), np.zeros((_N_SCRIPTS, 0), bool))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_texts / n))])
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counted = sample.mapInArrow(_count, "lang string, kind string, bucket long, n long")
    table = counted.groupBy("lang", "kind", "bucket").agg(F.sum("n").alias("n")).toArrow()  # bounded by the buckets
    languages = sorted(sizes)
    column = np.array([languages.index(x) for x in table["lang"].to_pylist()], int)
    is_script = np.array([x == "script" for x in table["kind"].to_pylist()], bool)
    bucket, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    trigrams, scripts = np.full((TRIGRAMS, len(languages)), 0.5), np.zeros((_N_SCRIPTS, len(languages)))
    trigrams[bucket[~is_script], column[~is_script]] += n[~is_script]
    scripts[bucket[is_script], column[is_script]] = n[is_script]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)), scripts >= 0.002 * scripts.sum(axis=0))


def _word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language, relative to the best; languages without its script lose."""
    buckets = _trigram_buckets(data)
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    for k in range(len(model.languages)):
        total = np.concatenate([[0.0], np.cumsum(model.trigrams[buckets, k])])
        scores[:, k] = total[ends] - total[starts]
    script = np.maximum.reduceat(_SCRIPT[data], starts) if len(starts) else np.zeros(0, int)
    possible = model.scripts[script]
    scores[~possible & possible.any(axis=1, keepdims=True)] -= 1000
    return scores - scores.max(axis=1, keepdims=True, initial=-np.inf)


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, where each change of language costs the penalty.

    Viterbi runs over all texts side by side: step t handles word t of every text that has one.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin = first[:-1][order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # texts longer than t
    stays = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int32)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, now = begin[:n] + t, best[:n]
        top = now.argmax(axis=1)
        switch = now[np.arange(n), top][:, None] - penalty
        source[at], stays[at] = top, now >= switch
        best[:n] = np.maximum(now, switch) + scores[at]
    labels = np.zeros(len(scores), np.int32)
    state = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(stays[at, state[:n]], state[:n], source[at])
    return labels


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Languages of every whole text: doc_id, lang_pred, score, spans.

    lang_pred covers most of the text's words, score is its share of them, and spans lists the runs of words in one
    language. A text that is null or has no letter gives "und", score 0 and no spans. Equal shares go to the language
    first in the alphabet. Other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # TRIGRAMS rows, whatever the corpus

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, max_bytes=8_000_000):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, first = find_words(data, offsets)
                known = _has_letter(part.column("text")) & bool(model.languages)
                labels = label_words(_word_scores(data, starts, ends, model), first) if model.languages else np.zeros(len(starts), np.int32)
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                counts = np.bincount(owner * len(names) + labels, minlength=part.num_rows * len(names)).reshape(-1, len(names))
                share = counts.max(axis=1) / np.maximum(1, counts.sum(axis=1))
                opens = np.flatnonzero(known[owner] & ((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0)))
                closes = np.minimum(np.append(opens[1:], len(owner)), first[owner[opens] + 1]) if len(opens) else opens
                spans = pa.StructArray.from_arrays(
                    [pa.array(opens - first[owner[opens]], pa.int64()), pa.array(closes - first[owner[opens]], pa.int64()), pa.array(names[labels[opens]], pa.string())],
                    ["first_word", "end_word", "lang"],
                )
                borders = pa.array(np.searchsorted(owner[opens], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(names[np.where(known, counts.argmax(axis=1), len(names) - 1)], pa.string()), pa.array(np.where(known, share, 0.0)), pa.ListArray.from_arrays(borders, spans)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    spans = "array<struct<first_word: long, end_word: long, lang: string>>"
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id long, lang_pred string, score double, spans {spans}")
