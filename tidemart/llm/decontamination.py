"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.rows import ROW, identified, python_ready, stored
from tidemart.llm.words import words_of

PRINTS = "array<struct<need:int,print:long,at:long,gram:string,before:array<string>,after:array<string>>>"
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each ``k`` consecutive word hashes."""
    total = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for i in range(k):
        total = (total + words[i:i + len(total)]) * _STEP
    total = (total ^ (total >> np.uint64(32))) * _MIX
    return total ^ (total >> np.uint64(29))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each ``window`` consecutive ones; of equal ones the last."""
    count = len(hashes) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    best = np.arange(count)
    for i in range(1, window):
        best = np.where(hashes[i:i + count] <= hashes[best], np.arange(i, i + count), best)
    return np.unique(best)


def screened(hashes: np.ndarray, screen: np.ndarray) -> np.ndarray:
    """Which hashes may be among those that the bit table ``screen`` was built from: both bits of them are set."""
    last = np.uint64(len(screen) * 64 - 1)
    found = np.ones(len(hashes), bool)
    for bit in (hashes & last, (hashes >> np.uint64(20)) & last):
        found &= (screen[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return found


def text_prints(texts: list[list[bytes]], span: int, gram: int, lengths: list[int], screen: np.ndarray | None) -> list[list[dict]]:
    """The fingerprints of some texts' words, each with its words and as many around them as a hit may reach.

    ``span`` words in common always hold a common print: the smallest hash of ``gram`` words
    among those of the span. For passages of fewer words, of each of ``lengths``, every run
    of that many words is a print.
    """
    words = [w for text in texts for w in (*text, b"")]  # an empty word parts the texts; no passage has one
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    out: list[list[dict]] = [[] for _ in texts]
    for need, k in [(span, gram), *((n, n) for n in lengths)]:
        own = gram_hashes(hashes, k)
        at = winnow(own, need - k + 1)
        if screen is not None:
            at = at[screened(own[at], screen)]
        text_of = np.searchsorted(ends, at)
        inside = at + k <= ends[text_of]
        for p, i, value in zip(at[inside].tolist(), text_of[inside].tolist(), own[at[inside]].view(np.int64).tolist()):
            end = int(ends[i])
            start = end - len(texts[i])
            out[i].append({"need": need, "print": value, "at": p - start, "gram": b" ".join(words[p:p + k]).decode(),
                           "before": [w.decode() for w in reversed(words[max(p - need + k, start):p])],
                           "after": [w.decode() for w in words[p + k:min(p + need, end)]]})
    return out


def fingerprints(texts: DataFrame, id_column: str, text_column: str, span: int, gram: int,
                 lengths: list[int] | None = None, screen: np.ndarray | None = None) -> DataFrame:
    """``ROW`` columns, the id, ``n_words`` and ``prints`` of every row.

    Without ``lengths`` each text is a passage to look for: one of fewer than ``span`` words is
    a single print. Only prints that pass ``screen`` are given.
    """
    spark = texts.sparkSession
    held = spark.sparkContext.broadcast(screen)

    def prints_of(texts: list[list[bytes]]) -> list[list[dict]]:
        if lengths is not None:
            return text_prints(texts, span, gram, lengths, held.value)
        return [p for t in texts for p in text_prints([t], span, gram, [len(t)] if 0 < len(t) < span else [], held.value)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, waiting, size = [], [], [], 0
            for text in batch.column(3):
                waiting.append(words_of(text.as_py()))
                counts.append(len(waiting[-1]))
                size += counts[-1]
                if size > 1 << 16:
                    prints += prints_of(waiting)
                    waiting, size = [], 0
            prints += prints_of(waiting)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(prints, kind)],
                                             names=[*ROW, id_column, "n_words", "prints"])

    text = pa.list_(pa.string())
    kind = pa.list_(pa.struct([("need", pa.int32()), ("print", pa.int64()), ("at", pa.int64()), ("gram", pa.string()),
                               ("before", text), ("after", text)]))
    source = python_ready(identified(texts, id_column, text_column))
    id_type = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"{ROW[0]} long, {ROW[1]} long, `{id_column}` {id_type}, n_words long, prints {PRINTS}")


def build_screen(prints: DataFrame, most_bits: int) -> np.ndarray:
    """A bit table of all ``print`` values: 64 bits for each, ``most_bits`` at most, where it only screens less."""
    words = 1 << (min(max(prints.count(), 1) * 64, most_bits) // 64 - 1).bit_length()
    last = F.lit(words * 64 - 1)
    bits = prints.select(F.explode(F.array(F.col("print").bitwiseAND(last), F.shiftrightunsigned("print", 20).bitwiseAND(last))).alias("bit"))
    table = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).toArrow()
    screen = np.zeros(words, np.int64)
    screen[table["word"].to_numpy()] = table["mask"].to_numpy()
    return screen.view(np.uint64)


def common_start(left: Column, right: Column) -> Column:
    """How many elements two arrays have in common from their start."""
    same = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    other = F.array_position(same, F.lit(False))
    return F.when(other == 0, F.size(same)).otherwise(other - 1)


def passage_hits(prints: DataFrame, passages: DataFrame) -> DataFrame:
    """Spans ``start`` to ``end`` (word numbers, end exclusive) that a document shares with a passage, and ``passage_id``.

    Joins the prints of both sides, then extends each common one word by word as far as a
    passage of the needed length around it can reach. A print that very many documents hold
    is split by the adaptive skew join: both sides are stored tables.
    """
    d = prints.select(*ROW, F.explode("prints").alias("d")).withColumn("print", F.col("d.print"))
    joined = d.join(passages, (d["print"] == passages["print"]) & (F.col("d.need") == F.col("p.need")) & (F.col("d.gram") == F.col("p.gram")))
    before, after = (common_start(F.col(f"d.{side}"), F.col(f"p.{side}")) for side in ("before", "after"))
    size = F.size(F.split("d.gram", " "))
    spans = joined.select(*ROW, "passage_id", "d.need", (F.col("d.at") - before).alias("start"), (F.col("d.at") + size + after).alias("end"))
    return spans.where("end - start >= need").drop("need")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_id: str = "item_id", item_text: str = "text", span: int = 10, gram: int = 8,
                       most_bits: int = 1 << 28) -> DataFrame:
    """Which words of each document belong to a passage that also stands in ``benchmark``.

    A passage is ``span`` consecutive words of an item, or the whole of an item with fewer. Texts
    are winnowed: of the hashes of ``gram`` consecutive words, the smallest in each window is
    kept, with windows of a length at which any shared passage holds a kept print. Common prints
    are extended to the passages around them and compared word by word, so hits are exact.

    Returns a row per document: ``ROW`` columns, the id, ``n_words``, ``n_hit`` (words inside any
    shared passage) and ``items`` (the sorted distinct ids, as text, of the items they come from).
    Null, empty and wordless texts have no words and no hits; neither have such items. Items with
    a null id count for ``n_hit`` but can't be listed; items with one id are listed once. Repeated
    rows and ids are each a row of the result. Other columns are ignored; empty tables are fine.

    The table that screens documents takes ``most_bits`` at most; results don't depend on it.
    """
    items = stored(fingerprints(benchmark, item_id, item_text, span, gram).select(
        F.col(item_id).cast("string").alias("passage_id"), F.explode("prints").alias("p")).withColumn("print", F.col("p.print")), "passages")
    lengths = sorted(r.need for r in items.select("p.need").distinct().collect() if r.need < span)
    prints = stored(fingerprints(docs, id_column, text_column, span, gram, lengths, build_screen(items.select("print").distinct(), most_bits)),
                    "document-prints")
    hits = passage_hits(prints, items)
    earlier = F.max("end").over(Window.partitionBy(*ROW).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(earlier, F.lit(0))), F.lit(0))
    found = hits.withColumn("fresh", fresh).groupBy(*ROW).agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("passage_id")).alias("items"))
    return prints.drop("prints").join(stored(found, "contaminated"), ROW, "left").select(
        *ROW, id_column, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
