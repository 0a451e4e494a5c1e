"""Ranked search: the best documents for each query, term at a time with limited accumulators."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.rows import ROW, identified, python_ready, stored
from tidemart.llm.words import words_of

LONGS, INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
#: A block of documents as an inverted index. ``docs`` and ``counts`` are the postings, those of ``terms[i]`` up to ``ends[i]``.
BLOCK = [("files", LONGS), ("rows", LONGS), ("lengths", LONGS), ("terms", INTS), ("ends", INTS), ("docs", INTS), ("counts", INTS)]


def query_terms(queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``ROW`` columns, the id and the distinct ``terms`` of every query that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(words_of(t.as_py()))) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(terms, pa.list_(pa.binary()))],
                                             names=[*ROW, id_column, "terms"])

    source = python_ready(identified(queries, id_column, text_column))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"{ROW[0]} long, {ROW[1]} long, `{id_column}` {kind}, terms array<binary>").where("size(terms) > 0")


def query_blocks(queries: DataFrame, most_terms: int) -> Iterator[list[tuple]]:
    """The queries one after another, in lists that hold about ``most_terms`` terms."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(tuple(row))
        size += len(row.terms)
        if size >= most_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def index_documents(docs: DataFrame, id_column: str, text_column: str, vocabulary: dict[bytes, int], block_docs: int) -> DataFrame:
    """An inverted index of the given terms, a row for each ``block_docs`` documents or fewer."""
    source = python_ready(identified(docs, id_column, text_column))
    held = source.sparkSession.sparkContext.broadcast(vocabulary)

    def block(docs: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        terms = np.array([t for d in docs for t in d[4]], np.int32)
        counts = np.array([c for d in docs for c in d[5]], np.int32)
        owner = np.repeat(np.arange(len(docs), dtype=np.int32), [len(d[4]) for d in docs])
        order = np.argsort(terms, kind="stable")
        names, sizes = np.unique(terms, return_counts=True)
        files, rows, ids, lengths = ([d[i] for d in docs] for i in range(4))
        columns = [files, rows, lengths, names, np.cumsum(sizes), owner[order], counts[order]]
        return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(id_type)), *(pa.array([c], t) for c, (_, t) in zip(columns, BLOCK))],
                                          names=["ids", *(n for n, _ in BLOCK)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, id_type = held.value, [], None
        for batch in batches:
            id_type = batch.schema.field(2).type
            for file, row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                words = words_of(text.as_py())
                found = Counter(t for t in map(known.get, words) if t is not None)
                waiting.append((file, row, doc_id, len(words), list(found), list(found.values())))
                if len(waiting) == block_docs:
                    yield block(waiting, id_type)
                    waiting = []
        if waiting:
            yield block(waiting, id_type)

    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(run, f"ids array<{kind}>, " + ", ".join(
        f"{n} array<{'long' if t == LONGS else 'int'}>" for n, t in BLOCK))


def best_of_block(postings: list[tuple[np.ndarray, np.ndarray, int]], count: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a block that may be among a query's ``k`` best, with their exact scores.

    ``postings`` holds (documents, what each gains, the most that any gains) for each term, the
    rarest first. A document gets an accumulator with the first term that it holds. Once all
    terms that are left can't lift a new one to the kth best score so far (or to ``least``, which
    ``k`` documents of other blocks have), no more are created; those that exist go on exactly.
    """
    scores, known = np.zeros(count, np.int64), np.zeros(count, bool)
    left, creating = sum(p[2] for p in postings), True
    for docs, gains, most in postings:
        if creating:
            held = scores[known]
            creating = left >= (max(least, int(np.partition(held, -k)[-k])) if len(held) >= k else least)
        if not creating:
            live = known[docs]
            docs, gains = docs[live], gains[live]
        scores[docs] += gains
        known[docs] = True
        left -= most
    found = np.flatnonzero((scores > 0) & (scores >= least))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found, scores[found]


def search_block(index: DataFrame, queries: list[list[int]], weights: dict[int, int], documents: int, terms: int, k: int) -> DataFrame:
    """Rows ``query`` (its number in ``queries``), document and ``score``: the ``k`` best of every task."""
    held = index.sparkSession.sparkContext.broadcast((queries, weights))
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = held.value
        least = [0] * len(wanted)
        best: list[list[tuple]] = [[] for _ in wanted]
        ids = None
        for batch in batches:
            for at in range(batch.num_rows):
                lists = {n: batch.column(i)[at].values for i, n in enumerate(batch.schema.names)}
                ids = lists["ids"]
                files, rows, lengths, names, ends, docs, counts = (lists[n].to_numpy(zero_copy_only=False) for n, _ in BLOCK)
                mass = 50 + (50 * lengths * documents) // max(terms, 1)
                counts = counts.astype(np.int64)
                gain = (1_000_000_000 * counts) // (1000 * counts + 20 * mass[docs])
                starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
                most = np.maximum.reduceat(gain, starts) if len(gain) else gain
                place = {t: (docs[s:e], gain[s:e] * weight[t], int(m) * weight[t])
                         for t, s, e, m in zip(names.tolist(), starts.tolist(), ends.tolist(), most.tolist())}
                for q, own in enumerate(wanted):
                    found, scores = best_of_block([place[t] for t in own if t in place], len(lengths), k, least[q])
                    if not len(found):
                        continue
                    best[q] += zip(scores.tolist(), files[found].tolist(), rows[found].tolist(), ids.take(pa.array(found)).to_pylist())
                    if len(best[q]) >= k:
                        best[q] = sorted(best[q], key=lambda x: (-x[0], x[3] is None, x[3], *x[1:3]))[:k]
                        least[q] = best[q][-1][0]
        if found := [(q, *x) for q, own in enumerate(best) for x in own]:
            query, score, file, row, doc = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(score, pa.int64()), pa.array(file, pa.int64()),
                                              pa.array(row, pa.int64()), pa.array(doc, ids.type)], names=["query", "score", *ROW, "found_id"])

    return index.mapInArrow(run, f"query int, score long, {ROW[0]} long, {ROW[1]} long, found_id {id_type}")


def search_documents(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     query_id: str = "item_id", query_text: str = "text", k: int = 50,
                     block_docs: int = 8192, block_terms: int = 1 << 16) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, exactly.

    A document's score adds up, over the query's distinct terms, the term's weight times its
    saturated frequency, which counts less in longer documents: the term's rarity among all
    documents and their mean length are taken over the whole table. Scores are whole numbers.

    Documents are indexed in blocks, and each block is searched for all queries, one term after
    another from the rarest on (see ``best_of_block``). Queries are taken in lists of about
    ``block_terms`` terms, so what is sent to the workers is bounded; each list reads all documents.

    Returns ``query_file_``, ``query_no_`` and ``query_id`` (the row of the query and its id),
    ``rank`` (from 1), ``ROW`` columns and id of the document, and ``score``. Of equal scores the
    smaller id is first, null ids last, repeated ones in the order of their rows. Null, empty and
    wordless texts are never found and find nothing. Repeated queries each have their own rows.
    Other columns are ignored; empty tables give no rows.
    """
    spark = docs.sparkSession
    found = None
    for block in query_blocks(stored(query_terms(queries, query_id, query_text), "queries"), block_terms):
        vocabulary = {t: i for i, t in enumerate(sorted({bytes(t) for q in block for t in q[3]}))}
        index = stored(index_documents(docs, id_column, text_column, vocabulary, block_docs), "search-index")
        with_terms = F.filter("lengths", lambda n: n > 0)
        documents, terms = index.select(F.sum(F.size(with_terms)), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
        sizes = F.transform("ends", lambda e, i: e - F.when(i > 0, F.get("ends", i - 1)).otherwise(0))
        holding = {r.term: r.df for r in index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), sizes.alias("size"))).alias("term", "size"))
                   .groupBy("term").agg(F.sum("size").alias("df")).toLocalIterator()}
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in holding.items()}
        wanted = [sorted((n for n in (vocabulary[bytes(t)] for t in q[3]) if n in weights), key=lambda n: (holding[n], n)) for q in block]
        if not weights:
            continue
        names = spark.createDataFrame([(i, *q[:3]) for i, q in enumerate(block)],
                                      f"query int, query_file_ long, query_no_ long, query_id {queries.schema[query_id].dataType.simpleString()}")
        part = stored(search_block(index, wanted, weights, documents, terms, k).join(names, "query").drop("query"), "search-results")
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], f"score long, {ROW[0]} long, {ROW[1]} long, found_id {docs.schema[id_column].dataType.simpleString()}, "
                                          f"query_file_ long, query_no_ long, query_id {queries.schema[query_id].dataType.simpleString()}")
    order = Window.partitionBy("query_file_", "query_no_").orderBy(F.desc("score"), F.asc_nulls_last("found_id"), *ROW)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_file_", "query_no_", "query_id", "rank", *ROW, "found_id", "score")
