"""Language identification by compression.

Text compresses best with a dictionary of its own language. Each language's
dictionary is raw text of labelled documents; a text gets the language whose
dictionary makes it smallest, and is marked when another comes close.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.llm.batches import stored, texts

#: Different labelled texts for each language's dictionary, and characters taken from each.
SAMPLED_TEXTS = 200
EXCERPT = 1500
LEVEL = 3


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language from a bounded sample of `labelled` (text, lang).

    The SAMPLED_TEXTS different texts of a language with the smallest hashes
    are drawn, all of them where there are fewer, so no language is left out
    and a rerun draws the same. An excerpt begins at a place that follows from
    the hash too. Rows without text or lang are left out. Languages come in
    descending order of their number of different texts, which settles ties.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", "text", F.xxhash64("text").alias("key"))
    different = labelled.select("lang", "key").distinct()
    counts = {r.lang: r["count"] for r in different.groupBy("lang").count().collect()}
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    drawn = stored(different.withColumn("place", place).where(F.col("place") <= SAMPLED_TEXTS).drop("place"), "drawn-texts")
    start = F.pmod("key", F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    excerpts = labelled.join(drawn, ["lang", "key"], "left_semi").groupBy("lang", "key").agg(F.min(F.substr("text", start, F.lit(EXCERPT))).alias("text"))
    samples: dict[str, list[str]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in excerpts.collect():
        samples[row.lang].append(row.text)
    return {lang: "\n".join(sorted(found)).lower().encode() for lang, found in samples.items()}


def _predict(dictionaries, least_margin: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = {}
        for lang, content in dictionaries.value.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)
        for batch in batches:
            found = []
            for text in texts(batch.column("text")):
                if not compressors or not any(map(str.isalpha, text)):
                    found.append(("und", 0.0, True))
                    continue
                data = text.lower().encode()
                sizes = sorted((len(c.compress(data)), k, lang) for k, (lang, c) in enumerate(compressors.items()))
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                found.append((sizes[0][2], margin, margin < least_margin))
            lang, score, unsure = zip(*found, strict=True) if found else ((), (), ())
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(unsure, pa.bool_())],
                names=[*kept, "lang_pred", "score", "unsure"],
            )

    return scan


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning, for testing: a third of them, by their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def identify_languages(documents: DataFrame, least_margin: float = 0.01) -> DataFrame:
    """Predict the language of every text from the labelled documents not held out.

    `documents` has columns doc_id, text and lang; others are ignored. Returns
    for each row doc_id, held_out, lang_pred, score (how much smaller the best
    language makes the text than the second, 0 to 1) and unsure (the score is
    below `least_margin`). Texts without a letter, and null, are `und`.
    """
    documents = documents.withColumn("held_out", held_out("doc_id"))
    dictionaries = documents.sparkSession.sparkContext.broadcast(learn_dictionaries(documents.where("not held_out")))
    schema = "doc_id long, held_out boolean, lang_pred string, score double, unsure boolean"
    return documents.select("doc_id", "held_out", "text").mapInArrow(_predict(dictionaries, least_margin), schema)
