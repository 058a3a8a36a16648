"""Frequent phrases and how strongly their words belong together, by Toivonen's sampling method.

1. A sample of ``SAMPLE_SHARE`` of the documents is mined level by level for
   phrases that are frequent in it, at a lowered threshold.
2. A pass over all documents counts these phrases and their negative border:
   every phrase that is not among them although both phrases that it has
   without its last and without its first word are.  All counts are exact.
3. If a border phrase turns out frequent, phrases that hold it were not all
   counted.  An expansion pass then counts every phrase that holds one of these
   failures and was not counted yet.  A frequent phrase that was not counted
   holds a shorter one that was and that failed, so this closes the search.
   The sample so decides how much the second pass has to do, not the result.

Which phrases are known as frequent travels to the tasks as a table of
``2 ** TABLE_BITS`` bits, 16 MB at most at any number of phrases.  Two phrases that
share a bit only cause more phrases to be counted than needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import hash_words, mix, text_slices
from tarmac.session import Stages

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
ABSORB_PERCENT = 100  # a phrase is dropped when a longer one has at least this share of its occurrences
SAMPLE_SHARE = 0.1
SAMPLE_LENIENCY = 0.4  # the sample's threshold, as a share of the occurrences to expect in it
TABLE_BITS = 27

_BREAK = b"\xff"  # stands in no UTF-8 text
_TO_BREAKS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d", _BREAK * 10)
_COUNT_SCHEMA = "lang string, phrase string, n long"


def words_and_breaks(texts: list[str | None]) -> list[bytes]:
    """The lower-cased words of all texts, with ``_BREAK`` wherever a phrase must end."""
    whole = _BREAK.join((t or "").encode("utf-8", "surrogatepass").lower() for t in texts)
    return whole.translate(_TO_BREAKS).replace(_BREAK, b" " + _BREAK + b" ").split()


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit table holds each key."""
    bit = keys >> np.uint64(64 - TABLE_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _lang_seed(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass")))


def _longer_keys(keys: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Keys of phrases of ``size`` words from those without their last word and those of that word."""
    return mix(keys * np.uint64(0x100000001B3) + last, size)


def _distinct(codes: np.ndarray, tokens: list[bytes], at: np.ndarray, size: int) -> tuple[list[bytes], np.ndarray]:
    """The phrases at the places ``at``, one for each distinct code, and how often each occurs."""
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    return [b" ".join(tokens[i:i + size]) for i in at[first].tolist()], counts


def count_phrases(lang: str, texts: list[str | None], known: np.ndarray, failed: np.ndarray | None,
                  longest: int) -> Iterator[tuple[list[bytes | None], np.ndarray]]:
    """Count phrases: (phrases, counts), once per number of words.

    Without ``failed``, counts all single words, their total (as the phrase
    None) and every longer phrase whose parts are both in the table ``known``.
    With it, counts only what this left out and holds a phrase in the table ``failed``.
    """
    tokens = words_and_breaks(texts)
    if not tokens:
        return
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    word, spelled = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    keys = word_keys = mix(hash_words(spelled) ^ _lang_seed(lang))
    real = np.array([s != _BREAK for s in spelled])
    if failed is None:
        counts = np.bincount(word, minlength=len(spelled))[real]
        yield [s for s, r in zip(spelled, real) if r], counts
        yield [None], counts.sum(keepdims=True)
    code, whole = word, real[word]
    held = (_holds(known, keys) & real)[word]
    hit = None if failed is None else (_holds(failed, keys) & real)[word]
    for size in range(2, longest + 1):
        counted = held[:-1] & held[1:]
        whole = whole[:-1] & real[word[size - 1:]]
        at = np.flatnonzero(counted)
        pairs, which = np.unique(code[at] * len(spelled) + word[at + size - 1], return_inverse=True)
        keys = _longer_keys(keys[pairs // len(spelled)], word_keys[pairs % len(spelled)], size)
        if failed is None:
            yield _distinct(which, tokens, at, size)
        else:
            hit = (hit[:-1] | hit[1:]) & whole
            left = np.flatnonzero(hit & ~counted)
            codes = word[left]
            for k in range(1, size):
                codes = np.unique(codes * len(spelled) + word[left + k], return_inverse=True)[1]
            yield _distinct(codes, tokens, left, size)
            hit[at] |= _holds(failed, keys)[which]
        code, held = np.zeros(len(counted), np.int64), np.zeros(len(counted), bool)
        code[at], held[at] = which, _holds(known, keys)[which]


def _key_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys under which tables hold phrases."""
    for batch in batches:
        found = []
        for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
            words = mix(hash_words(phrase.encode("utf-8", "surrogatepass").split(b" ")) ^ _lang_seed(lang))
            key = words[:1]
            for size in range(2, len(words) + 1):
                key = _longer_keys(key, words[size - 1:size], size)
            found.append(key)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["key"])


def _counter(tables: object, longest: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, failed = (t and np.frombuffer(zlib.decompress(t), np.uint64) for t in tables.value)
        for batch in batches:
            for rows in text_slices(batch):
                texts: dict[str, list] = {}
                for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                    texts.setdefault(lang, []).append(text)
                for lang, own in texts.items():
                    for phrases, counts in count_phrases(lang, own, known, failed, longest):
                        yield pa.RecordBatch.from_arrays([
                            pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                            pa.array(counts, pa.int64())], ["lang", "phrase", "n"])
    return count


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of all phrases; at most ``2 ** TABLE_BITS / 64`` rows reach the driver."""
    bit = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    rows = phrases.select("lang", "phrase").mapInArrow(_key_phrases, "key long").groupBy(F.shiftrightunsigned(bit, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(2 ** (TABLE_BITS - 6), np.uint64)
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def _count_pass(texts: DataFrame, min_count: int, longest: int, known: np.ndarray, failed: np.ndarray | None,
                stages: Stages) -> DataFrame:
    """One pass over ``texts``: the phrases with ``min_count`` occurrences among those that :func:`count_phrases` counts."""
    tables = texts.sparkSession.sparkContext.broadcast(
        tuple(None if t is None else zlib.compress(t.tobytes(), 1) for t in (known, failed)))
    counts = texts.mapInArrow(_counter(tables, longest), _COUNT_SCHEMA).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase").isNull(), 0).otherwise(F.regexp_count("phrase", F.lit(" ")) + 1)
    found = stages.land(counts.where((F.col("n") >= min_count) | F.col("phrase").isNull()).select("lang", "phrase", words.alias("words"), "n"))
    tables.destroy()
    return found


def _propose(sample: DataFrame, min_count: int, longest: int, stages: Stages) -> np.ndarray:
    """The table of all phrases that are frequent in a sample, found one more word at a time."""
    known = np.zeros(2 ** (TABLE_BITS - 6), np.uint64)
    for size in range(1, longest):
        found = _count_pass(sample, min_count, size, known, None, stages)
        known |= _bit_table(found.where(F.col("words") == size))
        stages.discard(found)
    return known


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """Every phrase of 1 to ``longest`` words with at least ``min_count`` occurrences in its language.

    Returns ``lang``, ``phrase``, ``words`` and ``n``, and one row of 0 words
    per language with the number of all its words.  See :func:`find_collocations` for what a phrase is.
    """
    stages = Stages(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    place = F.pmod(F.xxhash64(F.lit("phrases"), "text"), F.lit(1 << 30)) / float(1 << 30)
    lowered = max(2, int(min_count * SAMPLE_SHARE * SAMPLE_LENIENCY))
    known = _propose(texts.where(place < SAMPLE_SHARE), lowered, longest, stages)
    found = _count_pass(texts, min_count, longest, known, None, stages)
    failed = _bit_table(found.where(F.col("words").between(1, longest - 1))) & ~known
    if not failed.any():
        return found
    return found.unionByName(_count_pass(texts, min_count, longest, known, failed, stages))


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP,
                      absorb_percent: int = ABSORB_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more often than apart.

    Reads ``text`` and ``lang``; a missing language is ``und``, a missing text
    is empty.  Texts are lower-cased (A-Z) and end a phrase at ``. , ; : ! ?``
    and line ends; words are what spaces and tabs separate.  Phrases have 2 to
    ``longest`` words and ``a >= min_count`` occurrences.  A phrase is cut in
    two where ``score = floor(1000 * a * n / (l * r))`` is lowest, at the first
    such place; ``l`` and ``r`` count its parts, ``n`` all words of the
    language.  Phrases with at least ``absorb_percent`` of their occurrences
    inside one longer phrase are left out.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ranked by score, then
    ``a``, then phrase.  Repeated rows count again; an empty table gives an empty result.
    """
    stages = Stages(docs.sparkSession, "collocations")
    counted = stages.land(frequent_phrases(docs, min_count, longest))
    totals = counted.where("words = 0").select("lang", F.col("n").alias("total"))
    known = counted.where("words > 0").select("lang", "phrase", "words", "n")
    phrases = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    # What lies inside a longer phrase also lies inside one that is a single word longer and no rarer.
    part = lambda start, size: F.array_join(F.slice("parts", start, size), " ")
    inside = phrases.where("words > 2").select("lang", F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorb_percent * F.col("a"), F.lit(True)))

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
    cuts = cuts.join(totals, "lang").withColumns({"over": F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["total"],
                                                  "under": wide["l"] * wide["r"]})
    cuts = cuts.withColumn("score", F.expr("over div under"))
    lowest = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", rank).where(F.col("rank") <= top)
                  .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
