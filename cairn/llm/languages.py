"""Names the language of texts by how well they compress with text of each language.

A language is a dictionary of sample text.  A text is compressed piece by piece with
each dictionary in turn, and the language whose dictionary leaves the fewest bytes wins.  Case makes no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Compression level; higher ones find more matches in the dictionary and take longer.
LEVEL = 6
#: Texts are compressed in pieces of this many bytes, so that in a long text each part
#: is measured against the dictionary rather than against the parts before it.
PIECE_BYTES = 4096
#: The language of texts that have no letters.
UNDETERMINED = "und"
_FOUND = "doc_id long, nearest string, score double"


class Language(NamedTuple):
    name: str
    dictionary: bytes


def learn_languages(labelled: DataFrame, samples: int = 128, sample_chars: int = 500) -> list[Language]:
    """A dictionary for each language of ``labelled`` (text, lang), the commonest language first.

    Learns from a bounded sample: up to ``samples`` different texts of each language,
    chosen by hash from all over the table, with ``sample_chars`` characters of each.
    Copies of a text count once.  Rows without a language or a letter teach nothing.
    """
    texts = labelled.where("lang IS NOT NULL").select("lang", F.lower(F.substring("text", 1, sample_chars)).alias("sample")).where(F.col("sample").rlike(r"\p{L}"))
    hashed = texts.withColumn("hash", F.xxhash64("sample"))
    chosen = hashed.groupBy("lang", F.pmod("hash", F.lit(samples)).alias("slot")).agg(F.min("hash").alias("hash"), F.count(F.lit(1)).alias("n")).drop("slot")
    found = hashed.join(chosen, ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("sample").alias("sample"), F.first("n").alias("n"))
    languages = found.groupBy("lang").agg(F.sum("n").alias("n"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("hash", "sample"))), lambda s: s["sample"]), "\n").alias("text"))
    return [Language(row.lang, row.text.encode()) for row in languages.orderBy(F.desc("n"), "lang").collect()]


def _compressors(languages: list[Language]) -> list[zstandard.ZstdCompressor]:
    made = []
    for language in languages:
        dictionary = zstandard.ZstdCompressionDict(language.dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, source_size=PIECE_BYTES, dict_size=len(language.dictionary), write_content_size=False)
        dictionary.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary))
    return made


def _namer(languages: list[Language]):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(languages)

        def nearest(text: bytes | None) -> tuple[str, float]:
            if text is None or not languages:
                return UNDETERMINED, 0.0
            pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
            sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in compressors]
            best = sizes.index(min(sizes))  # of equals the first, which is the commonest
            others = sizes[:best] + sizes[best + 1 :]
            return languages[best].name, 1 - sizes[best] / min(others) if others else 1.0

        for batch in batches:
            names, scores = zip(*(nearest(text.as_py()) for text in batch["text"])) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "nearest", "score"])

    return name


def name_languages(docs: DataFrame, languages: list[Language], least_margin: float = 0.02) -> DataFrame:
    """The language of each row of ``docs`` (doc_id, text): ``doc_id``, ``language``, ``nearest``, ``score``.

    ``nearest`` is the language that compresses the whole text best, and ``score`` the
    share of bytes it saves over the runner-up, from 0 to 1.  ``language`` is the same,
    but ``und`` where the score is below ``least_margin``.  A text that is missing or has
    no letter is ``und`` with score 0 in both, as is every text if no language was
    learnt.  Each row gives a row, repeated ids included.
    """
    letters = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).cast("binary")
    found = docs.select(F.col("doc_id").cast("long"), letters.alias("text")).mapInArrow(_namer(languages), _FOUND)
    return found.select("doc_id", F.when(F.col("score") >= least_margin, F.col("nearest")).otherwise(UNDETERMINED).alias("language"), "nearest", "score")
