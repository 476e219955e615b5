"""Removal of lines that many documents repeat, found with two Bloom filters.

Lines are compared without white space at both ends and with A-Z in lower case.
One filter holds the hashes seen once, the other those seen twice.  Each task
notes the places in the filters that its own lines set, and the filters are put
together piece by piece.  Only a line whose hash was seen twice can be repeated,
and only such suspects are shuffled: an exact count then finds the lines that
enough documents hold, and the one document in which each of them stays.  Texts
without a suspect are never shuffled.

The filters grow with the number of lines up to ``MAX_FILTER_BITS``.  Beyond that
they let more lines through to the exact count, and the result stays the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import checked_join, read_table

LEAST_LENGTH = 20  # code points of a line that counts
LEAST_DOCUMENTS = 3
BITS_PER_LINE = 16
SEGMENT_BITS = 1 << 20
MAX_FILTER_BITS = 1 << 30  # 128 MB, sent to every executor
SPACE = b" \t\n\v\f\r"
HOT_KEYS = 10_000  # the most lines whose rows are kept out of the shuffle join

KEY = ["key_high", "key_low"]
MARKED = "row long, doc_id {id}, text string, n_lines long, lines array<int>, key_high array<long>, key_low array<long>"


def line_keys(text: str | None, least_length: int) -> dict[int, bytes]:
    """The 128-bit hashes of a text's lines that are long enough, by line number."""
    keys = {}
    for number, line in enumerate((text or "").encode("utf-8", "replace").lower().split(b"\n")):
        line = line.strip(SPACE)
        # A code point has up to four bytes.
        if len(line) >= 4 * least_length or (len(line) >= least_length and len(line.decode("utf-8", "replace")) >= least_length):
            keys[number] = blake2b(line, digest_size=16).digest()
    return keys


def places(keys: list[bytes], bits: int) -> np.ndarray:
    """Where the filters keep each key; ``bits`` is a power of two."""
    return (np.frombuffer(b"".join(keys), dtype="<u8")[::2] & np.uint64(bits - 1)).astype(np.int64)


def filter_bits(documents: DataFrame) -> int:
    """The size of the filters for all lines of ``documents``: a power of two."""
    text = F.col("text").cast("string")
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    lines = documents.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    return min(MAX_FILTER_BITS, max(SEGMENT_BITS, 1 << (int(lines) * BITS_PER_LINE - 1).bit_length()))


def seen_twice(documents: DataFrame, least_length: int = LEAST_LENGTH) -> np.ndarray:
    """The filter of hashes seen twice, as packed bits, from (text)."""
    bits = filter_bits(documents)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, dtype=np.int64)]
        for batch in batches:
            # A line repeated inside one document counts once.
            keys = [k for text in batch.column(0).to_pylist() for k in set(line_keys(text, least_length).values())]
            found.append(places(keys, bits))
        place, n = np.unique(np.concatenate(found), return_counts=True)
        cuts = np.flatnonzero(np.diff(place // SEGMENT_BITS, prepend=-1))
        for start, end in zip(cuts, np.append(cuts[1:], len(place)), strict=False):
            inside = (place[start:end] % SEGMENT_BITS).astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "segment": [int(place[start] // SEGMENT_BITS)], "seen": [inside.tobytes()],
                "again": [inside[n[start:end] > 1].tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, np.ndarray] = {}
        for rows in batches:
            for segment, seen, again in zip(rows["segment"], rows["seen"], rows["again"], strict=True):
                once, twice = filters.setdefault(segment, np.zeros((2, SEGMENT_BITS), dtype=bool))
                place = np.frombuffer(seen, dtype="<u4")
                twice[place[once[place]]] = True
                twice[np.frombuffer(again, dtype="<u4")] = True
                once[place] = True
        for segment, (_, twice) in filters.items():
            yield pd.DataFrame({"segment": [segment], "twice": [np.packbits(twice).tobytes()]})

    pieces = documents.select(F.make_valid_utf8(F.col("text").cast("string")).alias("text")).mapInArrow(
        note, "segment long, seen binary, again binary")
    out = np.zeros(bits // 8, dtype=np.uint8)
    for row in pieces.repartition("segment").mapInPandas(merge, "segment long, twice binary").collect():
        start = row["segment"] * SEGMENT_BITS // 8
        out[start:start + SEGMENT_BITS // 8] = np.frombuffer(row["twice"], dtype=np.uint8)
    return out


def mark_suspects(twice, least_length: int) -> Callable:
    """Each text with its number of lines, and the numbers and hashes of those in the filter ``twice``."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = twice.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys = [line_keys(text, least_length) for text in texts]
            found = [k for of_text in keys for k in of_text.values()]
            place = places(found, len(held) * 8)
            suspect = (held[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
            numbers = np.array([n for of_text in keys for n in of_text], dtype=np.int32)[suspect]
            halves = np.frombuffer(b"".join(found), dtype="<i8").reshape(-1, 2)[suspect]
            owner = np.repeat(np.arange(len(texts)), [len(k) for k in keys])[suspect]
            offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("text"),
                 pa.array([(t or "").count("\n") + 1 for t in texts], pa.int64()),
                 *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (numbers, halves[:, 0].copy(), halves[:, 1].copy()))],
                ["row", "doc_id", "text", "n_lines", "lines", *KEY])
    return mark


def without_numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts without the lines whose numbers are in ``dropped``."""
    for rows in batches:
        texts = []
        for text, dropped in zip(rows["text"], rows["dropped"], strict=True):
            gone = set(dropped)
            texts.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
        yield rows.assign(text=texts, n_dropped=rows["dropped"].map(len))[["doc_id", "text", "n_lines", "n_dropped"]]


def written(df: DataFrame) -> DataFrame:
    """``df`` as a new table below the shared checkpoint folder, read back."""
    path = f"{checkpoint_dir(df.sparkSession)}/lines-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_in(suspects: DataFrame, least_documents: int) -> DataFrame:
    """The lines that at least ``least_documents`` documents hold, and the largest doc_id of each."""
    holders = suspects.select(*KEY, "doc_id").distinct()
    return written(holders.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
                   .where(F.col("n") >= least_documents))


def drop_repeated_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                        least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): every text without its repeated lines.

    A line of at least ``least_length`` code points that at least ``least_documents``
    documents hold stays only in the largest doc_id that holds it, there in all
    its places.  ``n_lines`` counts the lines before the removal.  A null text
    counts as empty, which is one empty line.  Rows with the same doc_id are one
    document, and each of them is returned; a null doc_id is smaller than any
    other.  An empty table gives an empty result.  Other columns are ignored.
    """
    spark = documents.sparkSession
    twice = spark.sparkContext.broadcast(seen_twice(documents, least_length))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias("text"))
    marked = texts.mapInArrow(mark_suspects(twice, least_length),
                              MARKED.format(id=documents.schema["doc_id"].dataType.simpleString()))
    is_suspect = F.size("lines") > 0
    # Row numbers hold for this written table only; nothing else refers to them.
    suspected = written(marked.where(is_suspect))
    lines = suspected.select("row", "doc_id", F.explode(F.arrays_zip("lines", *KEY)).alias("line")).select(
        "row", "doc_id", "line.lines", *[f"line.{k}" for k in KEY])
    repeated = repeated_in(lines, least_documents)
    # Lines with at least this many documents are few, and their rows stay where they are.
    busy = max(1, (repeated.agg(F.sum("n")).first()[0] or 0) // HOT_KEYS)
    hot = F.broadcast(repeated.where(F.col("n") > busy))
    found = lines.join(hot, KEY).unionByName(
        checked_join(lines.join(hot, KEY, "left_anti"), repeated.where(F.col("n") <= busy), KEY))
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy("row").agg(
        F.collect_list("lines").alias("dropped"))
    none = F.array().cast("array<int>")
    kept = suspected.join(dropped, "row", "left").select(
        "doc_id", "text", "n_lines", F.coalesce("dropped", none).alias("dropped"))
    untouched = marked.where(~is_suspect).select("doc_id", "text", "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    return untouched.unionByName(kept.mapInPandas(without_numbers, untouched.schema))


def line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines every document loses as repeated ones, and a digest of the text that is left."""
    out = drop_repeated_lines(read_table(spark, source_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
