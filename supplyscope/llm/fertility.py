"""Quality rules on how well a public vocabulary fits a text.

Clean text of a language needs about as many characters for a token as other
text of that language, has few characters that fall back to bytes, and spreads
over tokens in a usual way. Encoded blobs, broken encodings and endless
repetition do not. What is usual is measured over the whole corpus, for each
language and length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from supplyscope.llm.batches import small_enough, stored, text_bytes, texts
from supplyscope.llm.encoding import FOLDER, Remembered
from supplyscope.llm.fingerprints import shingle_hashes, word_hashes

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_COLUMNS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "n_tokens": pa.int64(),
    "chars_per_token": pa.float64(),
    "byte_share": pa.float64(),
    "token_entropy": pa.float64(),
}
#: Measures and the least width of their bands, as a share of the median and as a value.
_BANDS = {"chars_per_token": (0.01, 0.0), "byte_share": (0.0, 0.01), "token_entropy": (0.01, 0.0)}
#: Texts of a language that make up a band; where a length has fewer, the nearest lengths count too.
LEAST_TEXTS = 50
#: With fewer texts than this in all, a language has no bands of its own and those of all languages hold.
LEAST_OF_LANGUAGE = 12


def _repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words that lie in a window of `width` words found twice or more."""
    windows = shingle_hashes(words, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    twice = order[np.append(same, False) | np.append(False, same)]
    turns = np.zeros(len(words) + 1, np.int64)
    turns[twice] += 1
    turns[twice + width] -= 1
    return int(np.count_nonzero(np.cumsum(turns)))


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _measure(model):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model.value)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        known = Remembered(lambda word: array("I", pieces.encode(word.decode())).tobytes())
        for batch in batches:
            column = batch.column("text")
            hashes, begins = word_hashes(*text_bytes(column))
            rows = []
            for k, text in enumerate(texts(column)):
                words = text.encode().split()
                ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32)
                known.trim()
                uses = np.unique(ids, return_counts=True)[1] / max(len(ids), 1)
                chars = len(text) - sum(map(text.count, _SPACES))
                rows.append(
                    (
                        len(words),
                        chars,
                        sum(map(text.count, _SYMBOLS)),
                        _duplicate_lines(text),
                        _repeated_words(hashes[begins[k] : begins[k + 1]]),
                        len(ids),
                        chars / max(len(ids), 1),
                        float(is_byte[ids].mean()) if len(ids) else 0.0,
                        float(-(uses * np.log2(uses)).sum()),
                    )
                )
            columns = list(zip(*rows, strict=True)) or [()] * len(_COLUMNS)
            kept = ["doc_id", "lang"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(c, t) for c, t in zip(columns, _COLUMNS.values(), strict=True))],
                names=[*kept, *_COLUMNS],
            )

    return scan


def _with_neighbours(sound: DataFrame) -> DataFrame:
    """Lend texts to length classes with too few of their own, from the nearest lengths of the same language that make up enough."""
    cells = stored(sound.groupBy("lang", "length_class").count(), "length-classes")
    away = F.abs(F.col("length_class") - F.col("to"))
    nearer = Window.partitionBy("lang", "to").orderBy("away").rangeBetween(Window.unboundedPreceding, -1)
    loans = cells.join(cells.select("lang", F.col("length_class").alias("to")), "lang").withColumn("away", away)
    loans = loans.withColumn("nearer", F.coalesce(F.sum("count").over(nearer), F.lit(0))).where(F.col("nearer") < LEAST_TEXTS)
    lent = small_enough(stored(loans.select("lang", "length_class", "to"), "lent-lengths"))
    near = sound.join(lent, ["lang", "length_class"]).withColumn("same_length", F.col("length_class") == F.col("to"))
    return near.drop("length_class").withColumnRenamed("to", "length_class")


def _bands(measures: DataFrame, by: list[str], spread: float, least: int = 1) -> DataFrame:
    """The usual range of each measure, from its quartiles."""
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in _BANDS]
    texts = [F.count("*").alias("texts"), F.count_if("same_length").alias("of_length")]
    found = measures.groupBy(*by).agg(*texts, *quartiles).where(F.col("texts") >= least)

    def band(name: str) -> Column:
        share, value = _BANDS[name]
        low, middle, high = (F.col(name)[k] for k in range(3))
        width = F.greatest(high - low, middle * share, F.lit(value)) * spread
        return F.struct((low - width).alias("low"), (high + width).alias("high")).alias(name)

    return found.select(*by, "of_length", F.struct(*map(band, _BANDS)).alias("band"))


def fertility_rules(documents: DataFrame, model: bytes, spread: float = 3.0) -> DataFrame:
    """Measure every text, and keep what is neither degenerate nor unusual for its language.

    `documents` has columns doc_id, text and lang; others are ignored. `model`
    is a sentencepiece model with byte fallback. A text fails the base rules
    with fewer than 10 words, or when over 20 % of them lie in repeated windows
    of five. It fails the vocabulary's rules when two of these lie over `spread`
    quartile ranges outside the quartiles of texts with the same lang (null is
    one of its own) and a similar number of tokens: characters per token, the
    share of byte tokens and the entropy of tokens. Where few texts of the
    language have a similar number, its nearest lengths count too, but entropy is
    held against texts of all languages with a similar number; so is everything
    in rare languages. Every text is judged. One measure alone is no ground, as a sound text may hold many numbers or names.
    Null texts have no words and fail.
    """
    schema = "doc_id long, lang string, " + ", ".join(f"{c} {'double' if t == pa.float64() else 'long'}" for c, t in _COLUMNS.items())
    shared = documents.sparkSession.sparkContext.broadcast(model)
    measures = stored(documents.select("doc_id", "text", "lang").mapInArrow(_measure(shared), schema), "fertility")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measures = measures.withColumn("base_failed", failed).withColumn("lang", F.coalesce("lang", F.lit("")))
    measures = measures.withColumn("length_class", F.floor(F.log2(F.col("n_tokens") + 1)))
    sound = measures.where("not base_failed").select("lang", "length_class", *_BANDS)
    own = _bands(_with_neighbours(sound), ["lang", "length_class"], spread, LEAST_OF_LANGUAGE)
    every = _bands(_with_neighbours(sound.withColumn("lang", F.lit(""))), ["length_class"], spread).select("length_class", F.col("band").alias("any_band"))
    bands = {name: F.coalesce("band", "any_band")[name] for name in _BANDS}
    # Entropy grows with length, more than it differs between languages.
    bands["token_entropy"] = F.when(F.col("of_length") >= LEAST_TEXTS, F.col("band")).otherwise(F.col("any_band"))["token_entropy"]
    outside = [F.coalesce(~F.col(name).between(band["low"], band["high"]), F.lit(False)).cast("int") for name, band in bands.items()]
    usual = sum(outside[1:], outside[0]) < 2
    return (
        measures.join(small_enough(stored(own, "language-bands")), ["lang", "length_class"], "left")
        .join(small_enough(stored(every, "length-bands")), "length_class", "left")
        .select("doc_id", *list(_COLUMNS)[:5], "base_failed", (~F.col("base_failed") & usual).alias("kept"), *list(_COLUMNS)[5:])
    )


def read_model(name: str, folder: str | None = None) -> bytes:
    """The content of a sentencepiece model file, for sending to tasks."""
    with open(os.path.join(folder or os.environ[FOLDER], name), "rb") as f:
        return f.read()
