"""Language identification by compression: the language whose sample text helps most to compress a text.

Each language has a raw-content zstandard dictionary, cut from texts known to be in it. A text is
compressed once with every dictionary; the smallest result names the language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakedesk.llm.tokens import forget_encoders

#: What a language is learned from: so many texts at most, and so many characters from each.
SAMPLE_TEXTS = 100
SAMPLE_CHARS = 640
#: Long texts are compressed in blocks, as a block's own beginning soon serves it better than the dictionary.
BLOCK_BYTES = 4096
#: The second smallest result must be larger by this share, or the text is rejected.
NARROW_MARGIN = 0.005
#: The share by which a language's result must be larger to be e times less credible.
SCALE = 0.02
UNKNOWN = "und"


def language_samples(texts: DataFrame) -> dict[str, bytes]:
    """Dictionary content for each value of ``lang``, from up to SAMPLE_TEXTS of its ``text`` values, chosen by hash.

    Texts that begin alike count as one, so that copies do not fill the sample. Nulls, and texts without letters, teach
    nothing. The result is of bounded size for each language; the commonest language comes first.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    known = texts.select("lang", F.lower(F.left("text", F.lit(SAMPLE_CHARS))).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    common = known.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("n_texts")).orderBy(F.desc("n"), "lang").collect()
    if not common:
        return {}
    # Hashes are spread evenly, so about twice the texts needed lie below the bound, and no task meets a whole language.
    bounds = F.create_map(*(F.lit(x) for row in common for x in (row.lang, min(2 ** 63 - 1, 2 ** 65 * SAMPLE_TEXTS // row.n_texts - 2 ** 63))))
    first = known.where(F.xxhash64("text") <= bounds[F.col("lang")]).distinct()
    rows = first.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
    samples: dict[str, list[str]] = {row.lang: [] for row in common}
    for row in rows.orderBy("lang", "n").collect():
        samples[row.lang].append(row.text)
    return {lang: "\n".join(own).encode() for lang, own in samples.items()}


def compressor(sample: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(strategy=zstandard.STRATEGY_GREEDY, window_log=18, hash_log=16, chain_log=16, search_log=4, min_match=4, target_length=8,
                                                   write_checksum=False, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def identify(docs: DataFrame, samples: Mapping[str, bytes]) -> DataFrame:
    """Adds each row's language by its whole ``text``: ``lang_pred``, ``score`` and ``accepted``, in place of columns so named.

    ``score`` runs from 0 to 1 and weighs the smallest result against the others. A text is not ``accepted``
    if another language comes within NARROW_MARGIN of the smallest. On a tie, the
    language named first in ``samples`` wins. Null texts, texts without a letter,
    and all texts when there are no samples get ``und``, score 0, and are not accepted.
    """
    names = list(samples)

    def run(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        compress = [compressor(samples[name]).compress for name in names]
        for batch in texts:
            found = []
            for text in batch.column(batch.num_columns - 1):
                text = text.as_py()
                if text is None or not names:
                    found.append((UNKNOWN, 0.0, False))
                    continue
                data = text.lower().encode("utf-8", "replace")
                blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(small(block)) for block in blocks) for small in compress])
                excess = sizes / sizes.min() - 1
                best = int(excess.argmin())
                found.append((names[best], float(1 / np.exp(-excess / SCALE).sum()), bool((np.delete(excess, best) >= NARROW_MARGIN).all())))
            lang, score, accepted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                                             names=["row", "lang_pred", "score", "accepted"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("string"))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    rows = docs.select(F.struct(*(docs[c] for c in kept)).alias("row"), lettered.alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, accepted boolean"
    return rows.mapInArrow(run, schema).select("row.*", "lang_pred", "score", "accepted")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = language_samples(docs.where(~held_out(5, 0)))
    return identify(docs.select("doc_id", held_out(5, 0).alias("held_out"), "text"), samples).select("doc_id", "held_out", "lang_pred", "score", "accepted")
