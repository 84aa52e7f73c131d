"""Finds documents whose word n-grams are mostly the same.

MinHash signatures are cut into bands. Texts that agree on a whole band share a bucket, and all texts of a bucket are
compared with each other on their full n-gram sets. Equal sets count as one text throughout, so copies cost no more than
other documents. Large buckets are compared part by part in many tasks, which pass on sums instead of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quote_engine.llm.components import connected_components
from quote_engine.session import stored

#: A pair at the threshold shares a band with this probability at least.
TARGET_RECALL = 0.9995
#: Rows of a band: more rows mean fewer chance meetings, but more bands for the same recall.
BAND_ROWS = 5
#: A bucket is cut into parts of about so many texts, or n-grams if these are more.
PART_TEXTS = 256
PART_GRAMS = 1_000_000
#: Words hashed at once.
SLICE_WORDS = 2_000_000


def band_count(threshold: float, rows: int = BAND_ROWS, recall: float = TARGET_RECALL) -> int:
    """The fewest bands with which a pair of the threshold's similarity is met with the given probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams; a text of fewer words has one for all of them."""
    words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    digests = [hashlib.blake2b(word.encode(), digest_size=8).digest() for word in coded.dictionary.to_pylist()]
    hashes = np.frombuffer(b"".join(digests), dtype="<u8")[coded.indices.to_numpy()] if digests else np.zeros(0, "<u8")
    blank = coded.dictionary.index("").as_py()
    real = coded.indices.to_numpy() != blank
    ends = np.cumsum([0, *words.value_lengths().to_numpy(zero_copy_only=False)])
    sets = []
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        own = hashes[start:end][real[start:end]]
        width = min(n, len(own))
        grams = np.zeros(len(own) - width + 1 if width else 0, dtype=np.uint64)
        for shift in range(width):
            grams = _mixed(grams + own[shift : shift + len(grams)])
        sets.append(np.unique(grams))
    return sets


def band_hashes(grams: np.ndarray, bands: int, rows: int, salts: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each band of the set's MinHash signature."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 4096):
        part = (short[start : start + 4096, None] ^ salts[0]) * salts[1]
        least = np.minimum(least, (part ^ (part >> np.uint32(15))).min(axis=0))
    band = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T.astype(np.uint64):
        band = _mixed(band + row)
    return band.view(np.int64)


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``text_hash``, ``set_key`` (of the n-gram set; null without words), ``n_grams`` and ``bands`` of each row."""
    salts = np.random.default_rng(11).integers(0, 2**32, (2, bands * rows), dtype=np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, hashes = [], [], []
            for start in range(0, batch.num_rows, 256):
                for grams in ngram_sets(batch.column(2).slice(start, 256), n):
                    keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).hexdigest() if len(grams) else None)
                    sizes.append(len(grams))
                    hashes.append(band_hashes(grams, bands, rows, salts) if len(grams) else [])
            columns = [pa.array(keys, pa.string()), pa.array(sizes, pa.int64()), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.record_batch([*batch.columns[:2], *columns], names=["id", "text_hash", "set_key", "n_grams", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    texts = docs.select("id", F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(sign, f"id {kind}, text_hash long, set_key string, n_grams long, bands array<long>")


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each of the sets numbered in ``left`` shares with each of those in ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = times[code] > 1
    owner, column = owner[repeated], (np.cumsum(times > 1) - 1)[code[repeated]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, last = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), column[last - 1] - start + 1), dtype=np.float32)
        has[owner[first:last], column[first:last] - start] = 1
        counts += has[left] @ has[right].T
    return counts


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links connect it to."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start] if first[start] < 0 else [], dtype=int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``node``, ``band``, ``hash`` and ``parts`` for every text in a bucket with others.

    Of buckets with the same texts only the one of the first band is kept. Large buckets are to be cut into ``parts``.
    """
    members = texts.select("node", "n_grams", F.posexplode("bands").alias("band", "hash"))
    texts_in = [F.bit_xor(F.xxhash64(F.lit(salt), "node")).alias(f"key{salt}") for salt in (0, 1)]
    parts = F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("n_grams") / PART_GRAMS)).cast("int").alias("parts")
    buckets = members.groupBy("band", "hash").agg(F.count("*").alias("size"), parts, *texts_in).where("size > 1")
    buckets = buckets.groupBy("size", "key0", "key1").agg(F.min(F.struct("band", "hash", "parts")).alias("bucket"))
    return members.select("node", "band", "hash").join(buckets.select("bucket.*"), ["band", "hash"])


def bucket_links(places: DataFrame, texts: DataFrame, threshold: float, n: int) -> DataFrame:
    """Compares all texts that share a bucket: ``a``, a text ``b`` it is connected to, and ``n_links``, once for each part met.

    Every two parts of a bucket meet in a task of their own. A pair counts in the first band it shares only, so the sums
    of ``n_links`` are exact, and no row is made for a pair.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        band, low, high = (table[name][0].as_py() for name in ("band", "low", "high"))
        part, nodes = table["part"].to_numpy(), table["node"].to_numpy()
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        new = np.ones((len(left), len(right)), dtype=bool) if low < high else left[:, None] < right
        for earlier in range(band):
            new &= bands[left, earlier][:, None] != bands[right, earlier]
        left, right, new = left[new.any(axis=1)], right[new.any(axis=0)], new[new.any(axis=1)][:, new.any(axis=0)]
        used = np.union1d(left, right)
        linked = np.zeros((len(used), len(used)), dtype=bool)
        if len(used):
            chosen = table["text"].combine_chunks().take(pa.array(used))
            sets = [own for start in range(0, len(used), 256) for own in ngram_sets(chosen.slice(start, 256), n)]
            sizes = np.array([len(own) for own in sets])
            left, right = np.searchsorted(used, left), np.searchsorted(used, right)
            common = common_counts(sets, left, right)
            linked[np.ix_(left, right)] = new & (common / (sizes[left][:, None] + sizes[right] - common) >= threshold)
            linked |= linked.T
        degrees = linked.sum(axis=1)
        some = degrees > 0
        columns = [nodes[used][some], nodes[used][first_linked(linked)][some], degrees[some]]
        return pa.table([pa.array(column, pa.int64()) for column in columns], names=["a", "b", "n_links"])

    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    met = places.select("node", "band", "hash", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    met = met.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other")
    met = met.join(texts, "node").groupBy("band", "hash", "low", "high")
    return met.applyInArrow(compare, "a long, b long, n_links long")


def similar_classes(docs: DataFrame, threshold: float, n: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_hash``, ``n_links`` and ``class`` (null without words) of every row, written out."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(signatures(rows, n, band_count(threshold), BAND_ROWS), "similarity_join")
    texts = signed.where("set_key IS NOT NULL").dropDuplicates(["set_key"])
    texts = stored(texts.withColumn("node", F.monotonically_increasing_id()), "similarity_join")

    places = stored(shared_buckets(texts), "similarity_join")
    wanted = texts.join(places.select("node").distinct(), "node").select("node", "text_hash", "bands")
    found = rows.select("text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
    found = stored(found.dropDuplicates(["node"]).select("node", "bands", "text"), "similarity_join")
    links = stored(bucket_links(places, found, threshold, n), "similarity_join")

    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    classes = texts.join(connected_components(links.select("a", "b")), "node", "left").join(degrees, "node", "left")
    classes = classes.select("set_key", F.coalesce("component", "node").alias("class"), "n_links")
    placed = signed.select("id", "text_hash", "set_key").join(classes, "set_key", "left")
    return stored(placed.select("id", "text_hash", F.coalesce("n_links", F.lit(0)).alias("n_links"), "class"), "similarity_join")


def join_similar(
    docs: DataFrame, threshold: float = 0.8, n: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column, ``class_id`` and ``n_links`` for every row.

    Texts are linked when the Jaccard similarity of their sets of ``n`` consecutive words is at least the threshold.
    Words are split at white space. ``class_id`` is the least id of all documents that links connect, copies included;
    ``n_links`` counts the other different texts that the document's text is linked to. Documents without words, null
    texts among them, are a class each. Repeated rows and repeated ids are judged row by row. Other columns are left out.

    The expected recall of a pair at the threshold is ``TARGET_RECALL``, and higher for closer pairs.
    """
    placed = similar_classes(docs, threshold, n, id_col, text_col)
    least = placed.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("class_id"))
    return placed.join(least, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.col("n_links").cast("long").alias("n_links")
    )


def drop_similar(
    docs: DataFrame, threshold: float = 0.8, n: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, of each class of ``join_similar`` only the one with the least id.

    Rows with equal id and text count as one. Documents without words all stay.
    """
    placed = similar_classes(docs, threshold, n, id_col, text_col)
    stay = placed.where("class IS NOT NULL").groupBy("class").agg(F.min(F.struct("id", "text_hash")).alias("row")).select("row.*")
    stay = stay.union(placed.where("class IS NULL").select("id", "text_hash"))
    own = ["_id_hash", "_text_hash"]
    stay = stay.select(F.xxhash64("id").alias(own[0]), F.col("text_hash").alias(own[1]))
    rows = docs.withColumns({own[0]: F.xxhash64(id_col), own[1]: F.xxhash64(F.col(text_col).cast("string"))})
    return rows.join(stay, own, "left_semi").dropDuplicates(own).drop(*own)
