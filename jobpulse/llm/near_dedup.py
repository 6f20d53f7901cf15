"""Near-duplicate documents: MinHash by fast similarity sketching, banding, exact check."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.components import components
from jobpulse.llm.shared import stored
from jobpulse.llm.shingles import mix, shingle_set, similar

#: Two sets that share 80% of their union miss each other in all bands once in 80,000
#: times, those that share 85% once in five million.
BANDS, ROWS = 48, 7

#: Counters that tell frequent shingles from rare ones, whatever the number of texts.
COUNTERS = 1 << 18

#: How many rarer shingles go along with each, to tell pairs that have met before.
BEFORE = 8


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """A MinHash sketch of a non-empty set of 64-bit hashes, with every bin filled.

    In round i < bins each item falls into a random bin; in round bins + j all fall
    into bin j, which fills whatever is empty. An item's value is its round plus a
    random fraction, and each bin keeps the smallest. Rounds are taken several at a
    time until no bin is empty, about bins * log(bins) values in all.
    """
    empty = np.uint64(2**64 - 1)
    kept = np.full(bins, empty)
    done = 0
    while done < 2 * bins and (kept == empty).any():
        rounds = np.arange(done, min(2 * bins, done + max(1, 3 * bins // len(items))), dtype=np.uint64)[:, None]
        value = mix(items + mix(rounds + np.uint64(1)))
        place = np.where(rounds < bins, value % np.uint64(bins), rounds - np.uint64(bins) * (rounds >= bins))
        value = (rounds << np.uint64(53)) | (mix(value) >> np.uint64(11))
        np.minimum.at(kept, place.astype(np.int64).ravel(), value.ravel())
        done += len(rounds)
    return kept


def band_keys(items: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One key per band of the sketch; sets that agree on a whole band share its key."""
    kept = sketch(items, bands * rows).reshape(bands, rows)
    start = np.arange(1, bands + 1, dtype=np.uint64)
    return reduce(lambda key, column: mix(key * np.uint64(31) + column), kept.T, start).view(np.int64)


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, keys): set_a and set_b together identify the set."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes, first, second, keys = [], [], [], []
            for text in batch.column(1):
                items = shingle_set(text.as_py(), words)
                sizes.append(len(items))
                first.append(int(mix(items).sum().view(np.int64)) if len(items) else 0)
                second.append(int(mix(items ^ np.uint64(0x5555555555555555)).sum().view(np.int64)) if len(items) else 0)
                keys.append(band_keys(items) if len(items) else [])
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, first, second))]
            names = ["doc_id", "n_shingles", "set_a", "set_b", "keys"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(keys, pa.list_(pa.int64()))], names)

    schema = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, schema)


def linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, items = None, None
        for batch in rows:
            keep = []
            for a, text, other in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b"), strict=True):
                if a != last:
                    last, items = a, shingle_set(text.as_py(), words)
                keep.append(similar(items, shingle_set(other.as_py(), words), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(batches, "a long, b long")


def rarest(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, component, size, place, key, before): the first shingles of every text in order of rarity.

    Of two sets that share `percent` of their union, the first common shingle lies
    within these. `before` holds the shingles that come just before one, BEFORE at
    most. Texts are (id, component, text). Counts are kept by hash in a fixed
    number of counters: any order that all sets share is right, and this one is short.
    """

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in rows:
            for text in batch.column(0):
                np.add.at(counts, (shingle_set(text.as_py(), words) % np.uint64(COUNTERS)).astype(np.int64), 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["slot", "n"])

    total = texts.select("text").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[total.slot.to_numpy(np.int64)] = total.n

    def first(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i, text in enumerate(batch.column(2)):
                items = shingle_set(text.as_py(), words)
                order = np.lexsort((items, frequency[(items % np.uint64(COUNTERS)).astype(np.int64)]))
                keys = items[order[: len(items) * (100 - percent) // 100 + 1]].view(np.int64)
                of = (batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), len(items))
                columns = [pa.array([value] * len(keys), pa.int64()) for value in of]
                earlier = np.arange(len(keys))[:, None] - np.arange(1, BEFORE + 1)
                ends = np.append(0, np.cumsum((earlier >= 0).sum(axis=1))).astype(np.int32)
                before = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[earlier[earlier >= 0]]))
                columns += [pa.array(np.arange(len(keys))), pa.array(keys), before]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "size", "place", "key", "before"])

    schema = "id long, component long, size long, place long, key long, before array<long>"
    return texts.select("id", "component", "text").mapInArrow(first, schema)


def still_apart(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of different components that can still be similar enough.

    They share one of their rarest shingles, and what follows it in both is long
    enough for the overlap they need. A passage that many texts share brings none of
    them together unless it makes up nearly all of the shorter one. A pair that also
    shares a shingle just before this one has met there, so it isn't made again.
    """
    first = stored(rarest(texts, words, percent), "rarest-shingles")
    parts = first.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max_by("component", F.struct("n", "component")).alias("largest")
    mixed = parts.groupBy("key").agg(largest, F.count(F.lit(1)).alias("parts"))
    # the shorter text of a pair meets the longer one within an even shorter stretch
    early = (100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")
    rows = first.join(mixed.filter("parts > 1").select("key", "largest"), "key").withColumn("early", early)
    x = rows.filter("component != largest").withColumn("side", F.when(F.col("early"), 1).otherwise(2)).alias("x")
    y = rows.withColumn("side", F.explode(F.expr("if(early, array(1, 2), array(1))"))).alias("y")
    enough = F.expr(f"{100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)")
    same = (F.col("x.key") == F.col("y.key")) & (F.col("x.side") == F.col("y.side"))
    # a pair outside the largest component would be found from both sides
    once = F.expr("(y.component = y.largest OR x.id < y.id) AND NOT arrays_overlap(x.before, y.before)")
    return (
        x.join(y, same & (F.col("x.component") != F.col("y.component")) & enough & once)
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )


def by_row(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """near_duplicates() for documents whose ids repeat or are null: rows are compared, then named."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"), "keyed-texts")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), words, percent)
    named = groups.select(F.col("doc_id").alias("row"), "n_shingles", "component_id").join(rows.select("row", "doc_id"), "row")
    least = named.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component_id").select(
        "doc_id", "n_shingles", F.col("least").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("least")).alias("kept")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    Two documents are linked if their sets share at least `percent` per cent of their
    union. Documents with equal sets count as one from the start. Distinct sets that
    share the key of a band are compared in full, each with the smallest id of its
    band. Where a band still holds several components, their members are compared if
    they share one of their rarest shingles and can overlap enough, which every
    similar pair does. So a large group of copies costs a few comparisons per
    document and band, and no link that the bands find is lost.

    docs needs doc_id and text. Returns doc_id, n_shingles, component_id (the smallest
    id that links lead to, its own included) and kept (doc_id = component_id), one row
    per input row. A text that is null or without words has no shingles and no links.
    Rows that share an id or have none are compared one by one; rows of one component
    and id are marked alike.
    """
    if not docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return by_row(docs, words, percent)
    sketches = stored(sketched(docs, words), "sketches")
    classes = stored(
        sketches.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id")), "classes"
    )
    keys = (
        sketches.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    )
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    members = stored(keys.join(shared.select("key", "least"), "key"), "band-members")
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    texts = stored(
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(involved, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .withColumnRenamed("doc_id", "id"),
        "compared-texts",
    )
    tried = stored(members.filter("least < id").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct(), "tried")
    links = stored(linked(tried, texts, words, percent), "links")
    groups = components(links)
    placed = members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi")
    apart = placed.join(split.select("key"), "key", "left_semi").select("id", "component").distinct()
    apart = still_apart(stored(apart.join(texts, "id"), "apart"), words, percent).join(tried, ["a", "b"], "left_anti")
    more = stored(linked(apart, texts, words, percent), "links")
    if not more.isEmpty():
        groups = components(links.unionAll(more))
    placed = classes.join(groups, "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(placed, ["set_a", "set_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )
