"""Quality rules: plain text measures, then a perplexity band per language.

A document must have enough words and few repeated ones. Its perplexity, each
word under the n-gram model of the language it suits best, must then lie inside
a band around its language's usual values: text far above it is noise, far below
it is filler. So texts that mix languages are no noise.
Last, its word pairs must not be far less known to the other texts of the
language than is usual: such text has words in no order, or no words at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.context import stored
from clickweave.llm import bytetext as bt
from clickweave.llm.perplexity import NgramModel, NgramsOf, count_ngrams, fit_models, gram_table
from clickweave.llm.wordpairs import known_grams

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: How many interquartile ranges a document's bits per character may lie below and above the quartiles of its
#: language.
BAND = (3.2, 6.0)
#: The least interquartile range to reckon with, in bits per character: many near copies of one text lie closer together
#: than the sound documents around them.
MIN_SPREAD = 0.03
#: Short texts vary more: at so many words both distances are doubled.
SHORT_WORDS = 20
#: How many interquartile ranges the mean log count of a document's word pairs may lie below the lower quartile.
PAIR_BAND = 3.0
#: A text is a copy, which doesn't tell what is usual, if others hold more than this share of its long word runs. All
#: runs count, about so many neighbours taken together.
COPIED, COPY_WORDS, COPY_TOGETHER = 0.3, 8, 8
SYMBOL_BYTES = bt.byte_class(b"#*$%&|<>")
WORD_START = ~bt.BLANK & ~bt.byte_class(range(0x80, 0xC0))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits_per_char double"


def text_measures(block: bt.Block) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words for each text."""
    data = block.data
    starts, ends = bt.runs(~bt.BLANK[data])
    bounds = bt.text_bounds(block, starts)
    owners = np.repeat(np.arange(block.rows), np.diff(bounds))
    windows = bt.window_hashes(bt.span_hashes(data, starts, ends), REPEAT_WINDOW)
    inside = np.flatnonzero(owners[REPEAT_WINDOW - 1:] == owners[:len(windows)])
    again = inside[bt.repeated(windows[inside], owners[inside])[0]]
    cover = np.zeros(len(starts), bool)
    for k in range(REPEAT_WINDOW):
        cover[again + k] = True
    covered = np.concatenate(([0], np.cumsum(cover)))

    line_starts, line_ends = bt.runs(data != 10)
    words_before = np.searchsorted(starts, line_starts)
    full = (words_before < len(starts)) & (np.append(starts, len(data))[words_before] < line_ends)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_owners = np.searchsorted(block.starts, line_starts, side="right") - 1
    same = bt.repeated(bt.span_hashes(data, line_starts, line_ends), line_owners)[1]
    return {
        "n_words": np.diff(bounds), "word_chars": block.per_text(WORD_START[data]),
        "n_symbols": block.per_text(SYMBOL_BYTES[data]),
        "n_dup_lines": np.bincount(line_owners[same], minlength=block.rows), "n_repeat_words": np.diff(covered[bounds]),
    }


def bits_per_char(block: bt.Block, models: Iterable[NgramModel], by_gram: np.ndarray) -> np.ndarray:
    """Log perplexity of each text, every word under the model that it suits best; null (NaN) for an empty one."""
    words = bt.runs(~bt.BLANK[block.data])[0]
    cuts = np.unique(np.concatenate(([0], words, block.starts, block.ends, [len(block.data)])))
    grams = NgramsOf(block.data, by_gram)
    best = np.min([np.diff(np.concatenate(([0], np.cumsum(model.bits_of_text(grams), dtype=np.float64)))[cuts]) for model in models], axis=0)
    total = np.concatenate(([0], np.cumsum(best)))
    with np.errstate(invalid="ignore", divide="ignore"):
        return (total[np.searchsorted(cuts, block.ends)] - total[np.searchsorted(cuts, block.starts)]) / (block.ends - block.starts)


def measure_batch(batch: pa.RecordBatch, models: dict[str, NgramModel]) -> dict[str, np.ndarray]:
    """All measures of each row of a batch with ``text``."""
    out = {c.split()[0]: np.zeros(batch.num_rows, c.split()[1].replace("long", "int64")) for c in MEASURES.split(", ")}
    by_gram = gram_table()
    for block in bt.blocks(batch["text"]):
        found = text_measures(block) | {"bits_per_char": bits_per_char(block, models.values(), by_gram)}
        for name, values in found.items():
            out[name][block.first:block.first + block.rows] = values
    return out


def text_key() -> Column:
    """Equal for rows of equal text and language."""
    return F.xxhash64("text", F.coalesce("lang", F.lit("")))


def measure(docs: DataFrame, models: dict[str, NgramModel]) -> DataFrame:
    """``doc_id, lang``, a hash of the text as ``text_key``, and the measures of every document."""

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure_batch(batch, models)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], batch["text_key"], *(pa.array(v, from_pandas=True) for v in found.values())],
                ["doc_id", "lang", "text_key", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("lang").cast("string"), text_key().alias("text_key"), "text").mapInArrow(
        run, f"doc_id {kind}, lang string, text_key long, {MEASURES}")


def base_failed(n_words, n_repeat_words):
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def usual_bits(measured: DataFrame) -> DataFrame:
    """``usual_lang, q1, q3``: quartiles of the bits per character of each language's different texts."""
    sound = measured.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    texts = sound.groupBy(F.coalesce("lang", F.lit("")).alias("usual_lang"), "text_key").agg(F.min("bits_per_char").alias("bits_per_char"))
    q = texts.groupBy("usual_lang").agg(
        F.percentile_approx("bits_per_char", [0.25, 0.75], 10000).alias("q"))
    return q.select("usual_lang", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))


def in_band(bits, n_words, q1, q3):
    """Works on columns and on arrays; ``n_words`` must be above 0."""
    spread = q3 - q1
    short = spread < MIN_SPREAD
    spread = F.when(short, MIN_SPREAD).otherwise(spread) if isinstance(spread, Column) else np.where(short, MIN_SPREAD, spread)
    unit = spread * (1 + (SHORT_WORDS / n_words) ** 0.5)
    return (bits >= q1 - BAND[0] * unit) & (bits <= q3 + BAND[1] * unit)


def usual_pairs(measured: DataFrame) -> DataFrame:
    """``pairs_lang, p1, p3``: quartiles of ``pair_log_count`` of each language's different texts that are no copies."""
    sound = measured.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")) & (F.coalesce("copied", F.lit(0)) <= COPIED))
    texts = sound.groupBy(F.coalesce("lang", F.lit("")).alias("pairs_lang"), "text_key").agg(F.min("pair_log_count").alias("n"))
    return texts.groupBy("pairs_lang").agg(F.percentile_approx("n", [0.25, 0.75], 10000).alias("p")).select(
        "pairs_lang", F.col("p")[0].alias("p1"), F.col("p")[1].alias("p3"))


def rate_texts(docs: DataFrame) -> DataFrame:
    """The columns of ``rate_documents`` and ``text_key``."""
    measured = stored(measure(docs, fit_models(count_ngrams(docs))), "rule-measures")
    words = measured.agg(F.sum("n_words")).first()[0] or 0
    keyed = docs.select(text_key().alias("text_key"), F.xxhash64(F.coalesce("lang", F.lit(""))).alias("lang_key"), "text")
    pairs = known_grams(keyed, words, "log_count").select("text_key", F.col("log_count").alias("pair_log_count"))
    copies = known_grams(keyed, words, "known", COPY_WORDS, COPY_TOGETHER).select("text_key", F.col("known").alias("copied"))
    measured = stored(measured.join(pairs.join(copies, "text_key", "left"), "text_key", "left"), "rule-pairs")
    lang = F.coalesce("lang", F.lit(""))
    rated = measured.join(F.broadcast(usual_bits(measured)), lang == F.col("usual_lang"), "left").join(
        F.broadcast(usual_pairs(measured)), lang == F.col("pairs_lang"), "left")  # a row per language each
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    inside = in_band(*map(F.col, ("bits_per_char", "n_words", "q1", "q3")))
    lowest = F.col("p1") - PAIR_BAND * (F.col("p3") - F.col("p1")) * (1 + (SHORT_WORDS / F.col("n_words")) ** 0.5)
    ordered = F.coalesce(F.col("pair_log_count") >= lowest, F.lit(True))
    return rated.select("doc_id", "lang", "text_key", *[c.split()[0] for c in MEASURES.split(", ")], "pair_log_count",
                        failed.alias("base_failed"), F.when(failed, False).otherwise(inside & ordered).alias("kept"))


def rate_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id, text, lang``; other columns are ignored. A null or
    empty text has no words and fails. A null language has a model and a band
    of its own. Repeated rows are rated one by one; an empty table gives none.
    """
    return rate_texts(docs).drop("text_key")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``rate_documents`` keeps."""
    kept = rate_texts(docs).where("kept").select(F.col("text_key").alias("__key")).distinct()
    return docs.withColumn("__key", text_key()).join(kept, "__key", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
