"""Find credentials in texts: known formats, and random-looking strings by character Markov models."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known formats, in the order in which spans with one start are listed: name, pattern, the
#: group that must be long enough, and its least length.
FORMATS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Strings that the Markov models judge: runs of the characters that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
#: Characters that a match can hold.
INSIDE = r"""A-Za-z0-9+/_.=\-"':\x20"""


def by_blocks(text: Column, size: int, result: Callable[[Column, Column], Column]) -> Column:
    """An array of ``result(block, place)`` for the blocks of a text, each of about ``size`` characters.

    Blocks end where no match can go on, so each is searched by itself. Work on one match may then
    run through its whole block, and long texts still take time in proportion to their length.
    """
    blocks = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{size}}}[{INSIDE}]*+(?:[^{INSIDE}]|\z)"), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("places"))
    places = F.aggregate(blocks, start, lambda so_far, block: F.struct(
        (so_far["at"] + F.length(block)).alias("at"), F.concat(so_far["places"], F.array(so_far["at"])).alias("places")), lambda s: s["places"])
    return F.zip_with(blocks, places, result)


def format_spans(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in characters, end exclusive.

    Splitting at the matches gives the text between them, so a running sum of lengths gives
    every match's place.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,size:int>>").alias("spans"))

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.coalesce(F.length(piece["value"]), F.lit(-1)).alias("size"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    found = F.filter(F.aggregate(pieces, start, step)["spans"], lambda s: s["size"] >= least)
    spans = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                  s["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def labelled_samples(docs: DataFrame, id_column: str, text_column: str, max_documents: int = 5000) -> DataFrame:
    """Strings with the label ``random``: what the Markov models learn from.

    Ordinary identifiers are the words of about ``max_documents`` documents, chosen by a hash
    of their id (all documents, if there are fewer), without anything in a known format.
    Random strings are digests derived from the same ids, in hexadecimal and base 64.
    """
    total = max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_column)), F.lit(total)) < max_documents)
    plain = F.coalesce(F.col(text_column), F.lit(""))
    for _, pattern, _, _ in FORMATS:
        plain = F.regexp_replace(plain, pattern, " ")
    words = chosen.select(F.explode(F.split(plain, r"[^A-Za-z0-9+/_=-]+")).alias("sample"), F.lit(False).alias("random"))
    digest = F.sha2(F.coalesce(F.col(id_column).cast("string"), F.lit("")), 256)
    keys = chosen.select(F.explode(F.array(F.substring(digest, 1, 40), F.base64(F.unhex(digest)))).alias("sample"),
                         F.lit(True).alias("random"))
    return words.union(keys).where(F.length("sample") >= 4)


def train_markov(samples: DataFrame, smoothing: float = 0.5, noise: float = 0.05) -> list[float]:
    """Log-likelihood ratios, random against ordinary, of each pair of ``ALPHABET`` characters.

    Counts character pairs per label; the result has one number for each pair, whatever the
    number of samples. Without samples of a label its model is uniform. Either model takes a
    share of ``noise`` for characters drawn evenly, so that a few rare pairs can't outweigh the rest.
    """
    pairs = (samples.select("random", F.explode(F.expr(
        "transform(sequence(1, length(sample) - 1), i -> substring(sample, i, 2))")).alias("pair"))
        .groupBy("random", "pair").count().collect())
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs}
    size = len(ALPHABET)
    ratios = []
    for a in ALPHABET:
        seen = {label: [counts.get((label, a + b), 0) for b in ALPHABET] for label in (True, False)}
        of = {label: sum(x) + smoothing * size for label, x in seen.items()}
        chance = {label: [(1 - noise) * (n + smoothing) / of[label] + noise / size for n in seen[label]] for label in (True, False)}
        ratios += [math.log(r) - math.log(o) for r, o in zip(chance[True], chance[False])]
    return ratios


def random_spans(text: Column, ratios: list[float], least_score: float, max_drop: float = 8.0) -> Column:
    """Spans of random stretches of at least 20 characters in ``CANDIDATE`` strings.

    A stretch starts where the sum of log-likelihood ratios leaves zero and ends at the sum's
    peak, once it has fallen by ``max_drop`` or back to zero. Both ends are moved out to the
    letters and digits around them. The peak must reach ``least_score``, whatever ordinary text
    stands before or after the stretch.
    """
    table, size, letters = F.lit(ratios), len(ALPHABET), ALPHABET.index("+")

    def pair(one: Column, two: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), two)
        ratio = F.element_at(table, ((F.instr(F.lit(ALPHABET), one) - 1) * size + place).cast("int"))
        return F.struct(F.when(two.isNull(), float("-inf")).otherwise(ratio).alias("ratio"),
                        (two.isNotNull() & (place <= letters)).alias("inner"))

    def stretches(run: Column) -> Column:
        string = F.substring(text, run["start"] + 1, run["end"] - run["start"])
        pairs = F.zip_with(F.split(string, ""), F.split(F.substring(string, F.lit(2), F.length(string)), ""), pair)  # one more closes the last stretch
        nothing = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"), F.lit(0).alias("start"),
                           F.lit(0).alias("end"), F.lit(0).alias("word"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def step(so_far: Column, pair: Column) -> Column:
            at = so_far["at"] + 1
            total = so_far["total"] + pair["ratio"]
            grows = (total > so_far["peak"]) | ((so_far["end"] == at) & pair["inner"])
            end = F.when(grows, at + 1).otherwise(so_far["end"])
            peak = F.greatest(so_far["peak"], total)
            over = (total <= 0) | (total < peak - max_drop)
            found = over & (peak >= least_score) & (end - so_far["start"] >= 20)
            word = F.when(pair["inner"], so_far["word"]).otherwise(at + 1)
            word = F.when(found, F.greatest(word, end)).otherwise(word)
            span = F.struct((run["start"] + so_far["start"]).alias("start"), F.lit(len(FORMATS)).alias("rank"),
                            (run["start"] + end).alias("end"), F.lit("random").alias("kind"))
            return F.struct(
                at.alias("at"), F.when(over, 0.0).otherwise(total).alias("total"), F.when(over, 0.0).otherwise(peak).alias("peak"),
                F.when(over, word).otherwise(so_far["start"]).alias("start"),
                F.when(over, F.greatest(word, at + 1)).otherwise(end).alias("end"), word.alias("word"),
                F.when(found, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

        return F.aggregate(pairs, nothing, step, lambda s: s["spans"])

    return F.flatten(F.transform(format_spans(text, "random", CANDIDATE, 0, 20, len(FORMATS)), stretches))


def find_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text", least_score: float = 14.0,
                 output: str = "secret_spans") -> DataFrame:
    """Add a column with every secret's span: ``start, rank, end, kind``, sorted by start.

    ``kind`` is a name of ``FORMATS``, or ``random`` for a stretch in no known format that the
    Markov models hold to be random; those that known spans cover are left out. A null text
    counts as empty and gives an empty list. A column named ``output`` is replaced, all
    others stay as they are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    nothing = F.array().cast(f"array<{SPAN}>")

    def searched(block: Column, place: Column) -> Column:
        known = F.concat(*[format_spans(block, kind, pattern, group, least, rank)
                           for rank, (kind, pattern, group, least) in enumerate(FORMATS)])
        by_model = F.when(block.rlike(CANDIDATE), random_spans(block, ratios, least_score)).otherwise(nothing)
        return F.struct(place.alias("place"), F.array_sort(known).alias("known"), by_model.alias("by_model"))

    any_match = reduce(or_, [text.rlike(pattern) for pattern in (CANDIDATE, *(f[1] for f in FORMATS))])
    found = docs.withColumn(output, F.when(any_match, by_blocks(text, 4096, searched)))

    def judged(block: Column) -> Column:
        def covered(span: Column) -> Column:
            """Whether known spans, taken in order, leave no gap from the span's start to its end."""
            reach = F.aggregate(block["known"], span["start"], lambda at, k: F.when(k["start"] <= at, F.greatest(at, k["end"])).otherwise(at))
            return reach >= span["end"]

        spans = F.array_sort(F.concat(block["known"], F.filter(block["by_model"], lambda s: ~covered(s))))
        return F.transform(spans, lambda s: F.struct((s["start"] + block["place"]).alias("start"), s["rank"].alias("rank"),
                                                     (s["end"] + block["place"]).alias("end"), s["kind"].alias("kind")))

    return found.withColumn(output, F.coalesce(F.flatten(F.transform(output, judged)), nothing))


def masked_text(spans_column: str, text_column: str = "text", mark: str = "<SECRET>") -> Column:
    """The text with each span replaced by ``mark``; texts without spans, null ones too, stay unchanged.

    The spans are those that ``find_secrets`` gives. Overlapping ones (a hexadecimal string
    assigned to a password) are replaced once.
    """
    text, spans = F.col(text_column), F.col(spans_column)

    def masked_block(block: Column, place: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def step(so_far: Column, span: Column) -> Column:
            begin, end = span["start"] - place, span["end"] - place
            between = F.substring(block, so_far["at"] + 1, F.greatest(begin - so_far["at"], F.lit(0)))
            fresh = begin >= so_far["at"]
            return F.struct(F.greatest(so_far["at"], end).alias("at"),
                            F.when(fresh, F.concat(so_far["out"], between, F.lit(mark))).otherwise(so_far["out"]).alias("out"))

        own = F.filter(spans, lambda s: (s["start"] >= place) & (s["start"] < place + F.length(block)))
        return F.aggregate(own, start, step, lambda s: F.concat(s["out"], F.substring(block, s["at"] + 1, F.length(block))))

    masked = F.array_join(by_blocks(text, 1 << 16, masked_block), "")
    return F.when(F.size(spans) > 0, masked).otherwise(text)
