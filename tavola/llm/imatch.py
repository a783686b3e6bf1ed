"""Document fingerprints by I-Match with several randomised lexicons.

Terms that are neither common nor rare in the corpus, by inverse document frequency, form the
lexicon. A fingerprint hashes the sorted distinct lexicon terms of a document, once for each of many
random subsets of the lexicon. A small edit changes only the subsets that hold a changed term, so the
share of equal hashes tells how alike two documents are. The subsets come in several densities: dense
ones tell short documents apart, sparse ones long documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.llm.texts import slices, strings, term_hashes

IDF_BAND = (3.0, 7.6)
SUBSETS = 16
DENSITIES = 11
SLICE_BYTES = 4 << 20
RANGE_ROWS = 4000


def lexicon(docs: DataFrame, text_column: str = "text", idf_band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Sorted 32-bit hashes of all terms whose idf, ``ln(documents / documents with the term)``, lies in the band.

    Counted over all documents. A term needs two documents at least. The result is small enough
    for every task: documents have a few hundred terms each on average, and each lexicon term
    takes up a fixed share of the documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in slices(batches):
            hashes, owners = term_hashes(strings(batch))
            pairs = np.unique(owners.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
            found, seen = np.unique((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), return_counts=True)
            terms, back = np.unique(np.concatenate([terms, found]), return_inverse=True)
            times = np.bincount(back, np.concatenate([times, seen]), len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"term": terms.astype(np.uint32).view(np.int32), "documents": times.astype(np.int32)})

    total = docs.count()
    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "term int, documents int")
    least, most = max(2.0, total * np.exp(-idf_band[1])), max(2.0, total * np.exp(-idf_band[0]))
    kept = counts.groupBy("term").agg(F.sum("documents").alias("documents")).where(F.col("documents").between(least, most))
    return np.sort(kept.select("term").toArrow().column("term").to_numpy().view(np.uint32))


def fingerprints(texts: list[str], terms: np.ndarray) -> np.ndarray:
    """One row for each text: a byte for each lexicon subset, 0 where the subset has no term of the text.

    A text without lexicon terms is fingerprinted by all its terms; a text without terms has zeros.
    """
    hashes, owners = term_hashes(texts)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    known = terms[np.minimum(np.searchsorted(terms, short), len(terms) - 1)] == short if len(terms) else np.zeros(len(short), bool)
    known |= np.bincount(owners[known], minlength=len(texts))[owners] == 0
    pairs = np.unique(owners[known].astype(np.uint64) << np.uint64(32) | short[known])
    result = np.zeros((len(texts), DENSITIES * SUBSETS), np.uint8)
    if not len(pairs):
        return result
    text = (pairs >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    term = (pairs & np.uint64(0xFFFFFFFF)) + np.uint64(1)
    for subset, odd in enumerate(np.random.default_rng(23).integers(1 << 60, 1 << 63, SUBSETS, dtype=np.uint64) | np.uint64(1)):
        mixed = term * odd
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(30)
        for density in range(DENSITIES):
            chosen = (mixed & np.uint64((1 << density) - 1)) == 0
            total = np.add.reduceat(np.where(chosen, mixed | np.uint64(1 << 63), np.uint64(0)), first)
            count = np.add.reduceat(chosen, first, dtype=np.int64)
            total = (total ^ total >> np.uint64(33)) * np.uint64(0x94D049BB133111EB) >> np.uint64(40)
            result[text[first], density * SUBSETS + subset] = np.where(count > 0, 1 + total % np.uint64(255), 0)
    return result


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How alike two rows of fingerprints are, from 0 to 1.

    Equal fingerprints give 1. Else it is the share of equal hashes among the subsets with a term of
    either text, over the densities at which some subsets have none: those hold about one term each.
    """
    shape = (len(left), DENSITIES, SUBSETS)
    used = ((left | right) > 0).reshape(shape)
    equal = used & (left == right).reshape(shape)
    sparse = used.sum(axis=2) < SUBSETS
    sparse[:, -1] = True
    counts, same = (used.sum(axis=2) * sparse).sum(axis=1), (equal.sum(axis=2) * sparse).sum(axis=1)
    return np.where((left == right).all(axis=1), 1.0, same / np.maximum(counts, 1))


def range_count(rows: int) -> int:
    """Into how many ranges to cut a table: one for each ``RANGE_ROWS`` rows, and from a quarter of a billion rows on, fewer but longer ones."""
    return max(1, min(rows // RANGE_ROWS, 4 * math.isqrt(rows)))


def _numbers(values: Iterable[int]) -> Column:
    """A constant array of whole numbers, made from one string so that a long one stays a small expression."""
    listed = ",".join(map(str, values))
    return F.split(F.lit(listed), ",").cast("array<bigint>") if listed else F.array().cast("array<bigint>")


def _count_above(place: Column, cuts: list[int]) -> Column:
    """How many of the distinct ``cuts`` are greater than ``place``, found in two steps: first the block of cuts, then the cut."""
    falling = sorted(cuts, reverse=True)
    block = math.isqrt(len(falling)) + 1
    above = lambda part: F.size(F.filter(part, lambda cut: cut > place))
    skipped = F.greatest(above(_numbers(falling[::block])) - 1, F.lit(0)) * block
    return skipped + above(F.slice(_numbers(falling), skipped + 1, block))


def with_next(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows ``(id, text, guest)`` dealt so that every document is followed by the next one, by descending id.

    Ids are cut into ranges, and each range also gets the document that comes after its last one, as
    a guest; the very last is followed by the very first. Texts move once. Of each range, only its bounds pass
    through the driver.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    place = F.coalesce("id", F.lit(-(1 << 63)))
    ranges = range_count(rows.count())
    cuts = rows.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    cuts = sorted({int(cut) for cut in cuts})
    numbered = rows.withColumn("range", _count_above(place, cuts))
    heads = dict(numbered.groupBy("range").agg(F.max(place)).collect())
    # a range's first document is also the guest of the range before it; ranges without rows are passed over
    filled = sorted(heads)
    before = {number: filled[i - 1] for i, number in enumerate(filled)}
    of_range = lambda values: F.element_at(_numbers(values.get(number, 0) for number in range(len(cuts) + 1)), F.col("range") + 1)
    homes = F.array_compact(F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                                    F.when(of_range(heads) == place, F.struct(of_range(before).cast("int").alias("range"), F.lit(True).alias("guest")))))
    dealt = numbered.select("id", "text", F.explode(homes).alias("home")).select("id", "text", "home.range", "home.guest")
    return (dealt.repartition(ranges, "range")
            .sortWithinPartitions("range", "guest", F.desc_nulls_last("id"), "text").select("id", "text", "guest"))


def compare_with_edits(docs: DataFrame, terms: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document, and an edited version whose last third comes from the next document.

    The next document is the one with the next smaller id; the last is followed by the first. Of a
    text with ``n`` characters, the last ``n // 3`` give way to as many from the start of the next
    text, or all it has. Returns ``id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``. A null text counts as empty; rows with equal ids follow each other by text, and
    rows without an id come last.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            texts = rows.column("text").to_pylist()
            own = np.flatnonzero(~rows.column("guest").to_numpy(zero_copy_only=False)[:-1])
            if not len(own):
                continue
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in own]
            prints, changed = fingerprints(texts, terms), fingerprints(edited, terms)
            mine = prints[own]
            yield pa.RecordBatch.from_pydict({
                "id": rows.column("id").take(pa.array(own)), "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()), "edited": edited,
                "fingerprint": [row.tobytes().hex() for row in mine], "edited_fingerprint": [row.tobytes().hex() for row in changed],
                "near_edited": likeness(mine, changed), "near_next": likeness(mine, prints[own + 1])})

    return with_next(docs, id_column, text_column).mapInArrow(
        work, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
