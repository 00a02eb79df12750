"""Benchmark decontamination: find training passages that hold test items.

The test items form a BM25 inverted index. Every document is cut into
overlapping passages, each passage is a query, and every item whose score
reaches a share of the item's own full score is retrieved; its question and its
answer are then looked up word for word, where a changed word costs one word.

Retrieval follows block-max WAND: each term's postings are cut into blocks with
the block's highest weight. The sum of these bounds over a passage's terms tells
which blocks can hold an item above the threshold; only those are scored. The
passages of a batch of documents are bounded and scored together, as arrays.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.common import read_documents, small_batches
from jobpulse.sources.tables import read_table

STRIDE = 64  # words; a passage is two strides long, so any 64 words lie whole in one passage
THRESHOLD = 0.6  # share of an item's own score
OVERLAP = 0.8  # share of the question and of the answer, in words or five-word shingles
SHINGLE_WORDS = 5
EDITED_WORDS = 8  # an item of so many words counts as held if one of them differs, however short its answer
REMOVING_WORDS = 8  # a shorter item, such as "What is it?", is found by chance and removes no document
BLOCK_ITEMS = 8
K1, B = 1.2, 0.75
ITEMS_PER_INDEX = 20_000  # an index of so many items is a few tens of MB; more items make more indexes

_BLANKED = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_BLANKED).split()


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def _edits(part: list[bytes], passage: list[bytes]) -> int:
    """The fewest words to change, add or drop that make `part` a stretch of the passage.

    All rows of the table of distances are kept as bits of one number (Myers, 1999).
    """
    places: dict[bytes, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(part)) - 1, 1 << len(part) >> 1
    up, down, edits = every, 0, len(part)
    least = edits
    for word in passage:
        same = places.get(word, 0)
        across = ((same & up) + up ^ up) | same
        more, fewer = down | ~(across | up) & every, up & across
        edits += bool(more & last) - bool(fewer & last)
        least = min(least, edits)
        same |= down
        more, fewer = more << 1, fewer << 1
        up, down = (fewer | ~(same | more)) & every, more & same & every
    return least


def _held(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part that the passage holds, by shingles or by words, whichever is more; 1 for an empty part.

    Shingles find a part in pieces; words find it with single words changed,
    each of which may break five shingles.
    """
    want = _shingles(part)
    if not want:
        return 1.0
    n = min(SHINGLE_WORDS, len(part))
    whole = len(want & {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)}) / len(want)
    return whole if whole == 1 else max(whole, 1 - _edits(part, passage) / len(part))


def _holds(item: list[bytes], passage: list[bytes], overlap: float) -> tuple[bool, float, float]:
    """Whether the passage holds the item, and the shares of its question and its answer."""
    cut = len(item) - len(item) // 3
    question, answer = _held(item[:cut], passage), _held(item[cut:], passage)
    held = min(question, answer) >= overlap
    if not held and len(item) >= EDITED_WORDS and 1 - 1 / len(item) >= overlap:
        held = max(question, answer) == 1 and _edits(item, passage) <= 1
    return held, question, answer


class ItemIndex:
    """BM25 weights of test items, as shares of each item's own score.

    An item is its words; the last third is its answer, the rest its question.
    Items longer than a stride are indexed by their stride-long pieces, and a
    passage that holds a piece counts for the item.
    """

    def __init__(self, items: list[tuple[object, str | None]]):
        self.ids, self.pieces = [], []
        for item, text in items:
            words = words_of(text)
            for start in range(0, len(words), STRIDE):
                piece = words[start:start + STRIDE]
                if start and len(piece) < STRIDE // 4:  # a short rest is no evidence of its own
                    continue
                self.ids.append(item)
                self.pieces.append(piece)
        n = len(self.pieces)
        seen = Counter(w for p in self.pieces for w in set(p))
        mean = sum(map(len, self.pieces)) / n if n else 1
        self.terms = {w: i for i, w in enumerate(sorted(seen))}
        weights = defaultdict(list)
        for i, piece in enumerate(self.pieces):
            counts = Counter(piece)
            own = {w: math.log(1 + (n - seen[w] + 0.5) / (seen[w] + 0.5)) * c * (K1 + 1)
                   / (c + K1 * (1 - B + B * len(piece) / mean)) for w, c in counts.items()}
            total = sum(own.values())
            for w, x in own.items():
                weights[self.terms[w]].append((i, x / total))
        flat = [(t, i, x) for t in range(len(self.terms)) for i, x in weights[t]]
        self.item = np.array([i for _, i, _ in flat], dtype=np.int64)
        self.weight = np.array([x for _, _, x in flat], dtype=np.float64)
        self.start = np.searchsorted(np.array([t for t, _, _ in flat], dtype=np.int64), np.arange(len(self.terms) + 1))
        blocks: dict[tuple[int, int], float] = {}
        for t, i, x in flat:
            blocks[t, i // BLOCK_ITEMS] = max(blocks.get((t, i // BLOCK_ITEMS), 0.0), x)
        self.block = np.array([b for _, b in blocks], dtype=np.int64)
        self.block_max = np.array(list(blocks.values()), dtype=np.float64)
        self.block_start = np.searchsorted(np.array([t for t, _ in blocks], dtype=np.int64), np.arange(len(self.terms) + 1))

    @staticmethod
    def _sums(query, term, start, target, weight, targets):
        """Sum of weights by (query, target): the pairs as numbers, and their sums."""
        length = start[term + 1] - start[term]
        at = np.repeat(start[term] - np.cumsum(length) + length, length) + np.arange(length.sum())
        pair = np.repeat(query, length) * targets + target[at]
        if len(pair) and pair.max() < 8 * len(pair):  # dense enough to add up in place
            total = np.bincount(pair, weight[at])
            pair = np.flatnonzero(total)
            return pair, total[pair]
        pair, where = np.unique(pair, return_inverse=True)
        return pair, np.bincount(where, weight[at], len(pair))

    def search(self, query: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (query, piece, score) with a score of at least `threshold`.

        `query` and `term` list each query's distinct terms, by query.
        """
        blocks = len(self.pieces) // BLOCK_ITEMS + 1
        pair, bound = self._sums(query, term, self.block_start, self.block, self.block_max, blocks)
        open_pairs = pair[bound >= threshold - 1e-9]
        live = np.isin(query, open_pairs // blocks)
        pair, score = self._sums(query[live], term[live], self.start, self.item, self.weight, len(self.pieces) + 1)
        q, piece = np.divmod(pair, len(self.pieces) + 1)
        found = (score >= threshold - 1e-9) & np.isin(q * blocks + piece // BLOCK_ITEMS, open_pairs)
        return q[found], piece[found], score[found]


def _finder(index: ItemIndex, threshold: float, overlap: float) -> Callable[[list, list], Iterator[tuple]]:
    def of_texts(ids: list, texts: list) -> Iterator[tuple]:
        words = [words_of(t) for t in texts]
        term = np.fromiter(chain.from_iterable(map(index.terms.get, w, repeat(-1)) for w in words), np.int64)
        size = np.array([len(w) for w in words], dtype=np.int64)
        first = np.concatenate([[0], np.cumsum(size // STRIDE + 1)])  # numbers the strides of the batch
        doc = np.repeat(np.arange(len(words)), size)
        within = np.arange(len(term)) - np.repeat(np.cumsum(size) - size, size)
        stride = first[doc] + within // STRIDE
        known = term >= 0
        stride, term, starts = stride[known], term[known], within[known] >= STRIDE
        # A word lies in the passage that starts at its stride and in the one before.
        keys = np.unique(np.concatenate([stride, stride[starts] - 1]) * len(index.terms) + np.concatenate([term, term[starts]]))
        if not len(keys):
            return
        best: dict[tuple, tuple] = {}
        for q, piece, score in zip(*map(np.ndarray.tolist, index.search(*np.divmod(keys, len(index.terms)), threshold))):
            d = int(np.searchsorted(first, q, side="right")) - 1
            at = (q - int(first[d])) * STRIDE
            passage, item = words[d][at:at + 2 * STRIDE], index.pieces[piece]
            held, question, answer = _holds(item, passage, overlap)
            key = (d, index.ids[piece])
            if held and (key not in best or (-score, at) < (-best[key][0], best[key][3])):
                best[key] = (score, question, answer, at)
        for (d, item), found in best.items():
            yield (ids[d], item, *found)

    return of_texts


def _matches(index: ItemIndex, threshold: float, overlap: float, id_type: pa.DataType):
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"]
    of_texts = _finder(index, threshold, overlap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(of_texts(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [id_type, id_type, *[pa.float64()] * 3, pa.int64()])], names=names)
    return run


def _indexes(items: DataFrame, id_col: str, text_col: str, items_per_index: int, least_words: int = 0) -> Iterator[ItemIndex]:
    """One index for each `items_per_index` items of at least `least_words` words; one without items if there are none."""
    rows = map(tuple, items.select(F.col(id_col).cast("long"), F.col(text_col)).orderBy(id_col).toLocalIterator())
    rows = (row for row in rows if len(words_of(row[1])) >= least_words)
    yield ItemIndex(list(islice(rows, items_per_index)))
    while part := list(islice(rows, items_per_index)):
        yield ItemIndex(part)


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", threshold: float = THRESHOLD,
                 overlap: float = OVERLAP, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """One row per document and test item that it holds, with the best passage's scores.

    Ids are read as long. Items without a word, and null texts, match nothing; a
    text shorter than an item never holds it; repeated rows are reported each.
    Items are read in parts of `items_per_index`, each of which is one index
    that travels with the tasks.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"
    found = [texts.mapInArrow(_matches(index, threshold, overlap, pa.int64()), schema)
             for index in _indexes(items, item_id_col, item_text_col, items_per_index)]
    return reduce(DataFrame.unionByName, found)


def without_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", items_per_index: int = ITEMS_PER_INDEX,
                       least_words: int = REMOVING_WORDS) -> DataFrame:
    """The rows of `docs` that hold no test item of at least `least_words` words, with their own columns.

    Each row is judged by its own text, whether its id is null or repeated.
    `contaminated` reports shorter items as well.
    """
    small_batches(docs.sparkSession)

    def clean(index: ItemIndex):
        of_texts = _finder(index, THRESHOLD, OVERLAP)

        @F.pandas_udf("boolean")
        def is_clean(texts: pd.Series) -> pd.Series:
            found = pd.Series(True, index=range(len(texts)))
            found[[row for row, *_ in of_texts(range(len(texts)), texts.tolist())]] = False
            return found
        return is_clean(F.col(text_col))

    for index in _indexes(items, "item_id", "text", items_per_index, least_words):
        docs = docs.where(clean(index))
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test items of the `benchmark` table found in the `documents` table."""
    return contaminated(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
