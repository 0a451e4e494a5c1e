"""Benchmark passages, spelling variants and ranked search against brute force. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tidemart.llm import acceptor, decontamination, lexical_search, spelling

WORDS = ["The", "of", "Räume", "État", "river", "It's", "stone,", "blue.", "x1", "12", "naïve", "…", "😀", "a-b"]
ITEMS = "item_id bigint, text string, doc_id string, n_words string"
DOCS = "doc_id bigint, text string, item_id string, print string, score string, rank string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def passages_and_texts(seed=5):
    """Items of 0 to 40 words, some equal or null; documents with whole items, parts and near misses of them."""
    rng = random.Random(seed)

    def text(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    items = [text(rng.randint(9, 40)) for _ in range(20)] + [text(4), text(7), "naïve blue river", "", None, "?!"]
    items = [(i, t, "clash", "clash") for i, t in enumerate(items)] + [(3, text(12), None, None), (None, text(15), None, None), (77, items[1], None, None)]
    docs = []
    for _ in range(60):
        parts = [text(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            words = (rng.choice(items)[1] or "").split()
            at = rng.randint(0, 12)
            parts += [" \n".join(words[at:at + rng.randint(5, 30)]).upper().replace("Ä", "ä").replace("É", "É"), text(rng.randint(0, 5))]
        docs.append(" ".join(parts))
    docs += ["", None, "?", " ".join(docs) * 5, docs[0], "river " * 300]
    rows = [(i, t, "clash", "clash", "clash", "clash") for i, t in enumerate(docs)]
    return items, [*rows, rows[2], rows[2], (None, docs[3], None, None, None, None)]


@pytest.mark.parametrize("most_bits", [64, 1 << 20])
def test_benchmark_passages(spark, most_bits):
    items, docs = passages_and_texts()
    windows = defaultdict(set)
    for item_id, text, *_ in items:
        words = plain_words(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[i:i + 10])].add(item_id)
    expected = []
    for doc_id, text, *_ in docs:
        words, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        expected.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    found = decontamination.find_contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), most_bits=most_bits)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr) == sorted(expected, key=repr)
    assert {len(e[3]) > 0 for e in expected} == {True, False}


def test_passages_of_empty_tables(spark):
    items, docs = (spark.createDataFrame(rows, schema) for rows, schema in zip(passages_and_texts(), (ITEMS, DOCS)))
    assert decontamination.find_contamination(docs.limit(0), items).collect() == []
    clean = decontamination.find_contamination(docs, items.limit(0)).collect()
    assert len(clean) == docs.count() and not any(r.n_hit for r in clean)


@pytest.mark.parametrize("block_docs, block_terms, k", [(7, 40, 5), (8192, 1 << 16, 50)])
def test_ranked_search(spark, block_docs, block_terms, k):
    items, docs = passages_and_texts(6)
    texts = [Counter(plain_words(d[1])) for d in docs]
    count, length = sum(bool(t) for t in texts), sum(t.total() for t in texts)
    holding = Counter(w for t in texts for w in t)
    weight = {w: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for w, n in holding.items()}
    expected = []
    for item_id, text, *_ in items:
        scores = []
        for doc, own in zip(docs, texts):
            m = 100 - 50 + (50 * own.total() * count) // length
            scores.append((-sum(weight[w] * (10 ** 9 * own[w] // (1000 * own[w] + 20 * m)) for w in set(plain_words(text)) if w in own),
                           doc[0] is None, doc[0]))
        best = sorted(s for s in scores if s[0])[:k]
        expected += [(item_id, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1)]
    found = lexical_search.search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k=k,
                                            block_docs=block_docs, block_terms=block_terms)
    assert sorted(((r.query_id, r["rank"], r.found_id, r.score) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def test_search_of_empty_tables(spark):
    items, docs = (spark.createDataFrame(rows, schema) for rows, schema in zip(passages_and_texts(), (ITEMS, DOCS)))
    assert lexical_search.search_documents(docs.limit(0), items).collect() == []
    assert lexical_search.search_documents(docs, items.limit(0)).collect() == []


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.mark.parametrize("letters", ["ab", "abé😀", "abcdefgh"])
@pytest.mark.parametrize("count", [0, 1, 30, 250])
def test_composition(letters, count):
    rng = random.Random(count)
    words = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(0, 7))) for _ in range(count)})
    found = [tuple(sorted(p)) for i, j in acceptor.one_edit_pairs(words) for p in zip(i.tolist(), j.tolist())]
    assert sorted(found) == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


def spelled_texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(3, 7))) for _ in range(150)]
    texts = [" ".join(rng.choice(words[:rng.choice([3, 20, 150])]) for _ in range(rng.randint(1, 60))) + rng.choice(["!", "…x", ""]) for _ in range(200)]
    texts.append(" ".join(["bababa"] * 200 + ["bababab"] * 50 + ["babababx"] * 9))  # a chain of forms
    rows = [(t, "clash") for t in [*texts, None, "", "y" * 9000, "ÀÀÀÀÀ×÷"]]
    return rows + rows[:3] + [("y" * 9000, "clash")] * 3


@pytest.mark.parametrize("most_words", [4, 20_000])
def test_spelling_variants(spark, most_words):
    """Also with a vocabulary that is parted by several leading letters."""
    rows = spelled_texts()
    counts = Counter(w for t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [lowered(w)] if len(w) >= 4)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 3 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    df = spark.createDataFrame(rows, "text string, word string")
    found = spelling.spelling_variants(df, shortest=4, least=2, ratio=3, most_words=most_words).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()), key=repr)
    assert any(form[f] for f in form.values() if f)
    assert spelling.spelling_variants(df.limit(0)).collect() == []
