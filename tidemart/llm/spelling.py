"""Spelling variants: rare words grouped under the common words that they are one edit away from."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.acceptor import one_edit_pairs
from tidemart.llm.rows import python_ready, stored

_LETTERS = {*range(0x61, 0x7B), *range(0xC0, 0x100)}
#: Each Latin-1 character: A-Z in lower case, other signs as a space, the rest as it is.
_KEPT = bytes(c if c in _LETTERS else c + 32 if 0x41 <= c <= 0x5A else 32 for c in range(256))


def latin_words(text: str | None) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, in Latin-1: one byte for each character."""
    return (text or "").encode("latin-1", "replace").translate(_KEPT).split()


def word_counts(docs: DataFrame, text_column: str = "text", shortest: int = 6, most_held: int = 1 << 19) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for words of ``shortest`` characters or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in held], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(w for w in latin_words(text.as_py()) if len(w) >= shortest)
                if len(held) >= most_held:
                    yield counted()
                    held = Counter()
        if held:
            yield counted()

    return python_ready(docs.select(text_column)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _composed(table: pa.Table) -> pa.Table:
    """All pairs of near words within one partition of the vocabulary, both ways round."""
    words = np.array(table["word"].to_pylist(), object)
    order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
    pairs = [(i, j) for i, j in one_edit_pairs(words[order].tolist())]
    i, j = (order[np.concatenate([np.zeros(0, np.int64), *x])] for x in (zip(*pairs) if pairs else ((), ())))
    left, right = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
    return pa.table({"word": table["word"].take(left), "near": table["word"].take(right), "near_n": table["n"].take(right)})


def near_words(vocabulary: DataFrame, most_words: int = 20_000) -> DataFrame:
    """``word, near, near_n``: all pairs of words that differ by exactly one inserted, deleted or replaced character.

    ``vocabulary`` has distinct words and their counts ``n``. It is parted by the state that its
    acceptor is in after the leading letters, with as many letters as it takes to leave at most
    ``most_words`` words in a partition. Each partition builds its own minimised acceptor and
    composes it with the one-edit transducer and itself. An edit within the leading letters goes
    from one partition to another. Both words then have the same rest, by which they are joined.
    """
    columns, pairs, parts, depth = "word string, near string, near_n long", [], [], 0
    rest = vocabulary.select("word", "n")
    while True:
        lead = F.substring("word", 1, depth)
        sizes = stored(rest.groupBy(lead.alias("lead")).agg(F.count("*").alias("size")), "word-partitions")
        placed = rest.withColumn("lead", lead).join(sizes, "lead")
        parts.append(placed.where(F.col("size") <= most_words).select("lead", "word", "n"))
        if not sizes.where(F.col("size") > most_words).limit(1).count():
            break
        rest = stored(placed.where(F.col("size") > most_words).select("word", "n"), "crowded-words")
        letter = F.substring("word", depth + 1, 1)

        def keyed(name: str, skipped: int) -> DataFrame:
            tail = F.expr(f"substring(word, {depth + skipped + 1})")
            return rest.select(lead.alias("lead"), tail.alias("tail"), letter.alias(f"{name}_letter"), F.col("word").alias(name),
                               F.col("n").alias(f"{name}_n"), F.lit(skipped == 0).alias(f"{name}_whole")).where(
                                   F.lit(skipped == 0) | (letter != ""))

        edges = keyed("a", 1).join(keyed("b", 1).union(keyed("b", 0)), ["lead", "tail"]).where("a_letter <> b_letter")
        both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                       F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
        pairs.append(edges.select(F.inline(F.when(F.col("b_whole"), both).otherwise(F.slice(both, 1, 1)))))
        depth += 1
    parted = parts[0]
    for part in parts[1:]:
        parted = parted.union(part)
    found = python_ready(parted).groupBy("lead").applyInArrow(_composed, columns)
    for part in pairs:
        found = found.union(part)
    return found


def group_variants(vocabulary: DataFrame, ratio: int = 5, most_words: int = 20_000) -> DataFrame:
    """Give each word of ``vocabulary`` (``word, n``) its more common form.

    Adds ``n_near`` (how many words are one edit away), ``form`` (of those the most common one, if
    it is ``ratio`` times as common as the word or more, else null; of equally common ones the
    first), ``form_n`` and ``root``: the word at the end of the chain of forms, or the word itself.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary, most_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= ratio * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; a form is always more common, so chains end
        roots = stored(roots, "word-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(onward, "root", "left_semi").limit(1).count():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_column: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5,
                      most_words: int = 20_000) -> DataFrame:
    """Group the words of all texts with their spelling variants (see ``group_variants``).

    Words are runs of Latin letters, with only A-Z in lower case, of ``shortest`` characters or more that
    occur ``least`` times or more in all texts together. Repeated rows count again. Null and empty
    texts have no words, an empty table gives no rows, and other columns are ignored.
    """
    return group_variants(word_counts(docs, text_column, shortest).where(F.col("n") >= least), ratio, most_words)
