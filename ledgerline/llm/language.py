"""Language identification by compression: the language whose dictionary packs a text smallest.

Each language has a zstandard dictionary of raw text from labelled documents.
A text is compressed with each in turn. The smallest result names the
language; where the runner-up is almost as small, the answer is marked as not
reliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.sources.tables import read_table

#: Relative difference in size, to the runner-up, at which an answer counts as reliable.
NARROW = 0.02
#: Texts are compressed in pieces of so many bytes, so that a long one doesn't become its own dictionary.
PIECE = 8192
#: zstandard's level; lower ones find too few of the short matches that tell languages apart.
LEVEL = 6
UNKNOWN = "und"


def learn_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", passages: int = 150,
                       passage_chars: int = 300) -> dict[str, bytes]:
    """A raw-content dictionary for every language among the labelled documents.

    It is made from a bounded sample: about so many passages per language, each
    from one document, chosen by the text's hash. Rows without text or
    language teach nothing; equal texts count once.
    """
    rows = read_columns(docs, text=text_col, lang=lang_col).where("lang is not null and length(trim(text)) > 0")
    share = rows.groupBy("lang").agg((F.lit(2.0 * passages) / F.count("*")).alias("share"))
    order = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - passage_chars, F.lit(1))) + 1
    sample = (rows.withColumn("order", order).join(F.broadcast(share), "lang").where(F.col("order") < F.col("share") * 1_000_003)
              .select("lang", "order", F.substring("text", start.cast("int"), F.lit(passage_chars)).alias("passage")).distinct())
    found: dict[str, list] = {}
    for row in sample.collect():
        found.setdefault(row.lang, []).append((row.order, row.passage))
    return {lang: "\n".join(text for _, text in sorted(found[lang])[:passages]).encode().lower() for lang in sorted(found)}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score (0 to 1) and reliable.

    The score is 0.5 where the margin is just wide enough to be reliable. A
    text that is null or has no letter is `und` with score 0, as is every text
    if no language was learned. Equal sizes go to the language first in order.
    """
    names = sorted(dictionaries)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for name in names:
            raw = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False))
        for batch in batches:
            langs, scores = [], []
            for has_letter, text in zip(batch.column("has_letter").to_pylist(), batch.column("text")):
                if not has_letter or not packers:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                whole = text.as_buffer().to_pybytes().lower()
                pieces = [whole[i:i + PIECE] for i in range(0, len(whole), PIECE)]
                sizes = sorted((sum(len(packer.compress(piece)) for piece in pieces), name) for packer, name in zip(packers, names))
                margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
                langs.append(sizes[0][1])
                scores.append(margin / (margin + NARROW))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    rows = read_columns(docs, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(classify, f"doc_id {kind}, lang_pred string, score double").withColumn("reliable", F.col("score") >= 0.5)


def is_held_out(doc_id: str | Column = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that is kept from training; a null id is trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document under root, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    learned = learn_dictionaries(docs.where(~is_held_out()))
    return identify_language(docs, learned).withColumn("held_out", is_held_out())
