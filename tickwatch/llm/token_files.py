"""Token ids in binary files with constant-time access by document id.

``ids-NNNNNN.bin`` holds the ids of a range of documents, in ascending order of
id, as little-endian unsigned integers of two bytes (four if the vocabulary
needs them). ``index-NNNNNN.npz`` holds a minimal perfect hash of the keys that
fall into one bucket: a key leads to one slot, which has the key's fingerprint,
the file, the position in it, the number of ids, and the number of ids of all
documents before. A key that isn't stored almost surely meets another fingerprint.

Hashing follows the method of levels of bit arrays: keys alone at their
position in one level are placed there, the others try again in the next.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.tables import kept, read_table, small
from tickwatch.llm.tokens import tokenizer_file, word_encoder
from tickwatch.llm.words import column_chunks, mix, offsets
from tickwatch.session import work_folder

BUCKET_KEYS = 50_000  # documents in one index file, about
SLICE_IDS = 8_000_000  # ids of a file that one task reads
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Sends each of n distinct 64-bit keys to its own number below n.

    Copies of a key share a number, and as many numbers at the end stay free.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) for bits in levels]
        self.before = offsets(int(bits.sum()) for bits in levels)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, keys = [], np.unique(keys)
        while len(keys):
            at = cls._places(keys, len(levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.array([level + 1]))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that wasn't given."""
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = self._places(keys[rest], level, len(bits))
            here = bits[at]
            out[rest[here]] = self.before[level] + self.ranks[level][at[here]] - 1
            rest = rest[~here]
        return out


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of its file system, by default Spark's, as pyarrow names it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/(?!/)", "file:///", re.sub("^s3[an]:", "s3:", uri))


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a URI."""
    return pafs.FileSystem.from_uri(folder)


def write_file(folder: str, name: str, parts: Iterator[bytes]) -> None:
    """Write a file under a name of its own, then give it the final one, so repeated tasks do no harm."""
    system, path = open_folder(folder)
    draft = f"{path}/{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as file:
        for part in parts:
            file.write(part)
    system.move(draft, f"{path}/{name}")


def key_hash() -> Column:
    """The 64-bit key of a document: its id, and which of the rows with that id it is."""
    return F.xxhash64("doc_id", "copy")


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> DataFrame:
    """Encode all texts and write the files; return the keys written: ``doc_id`` and ``copy``.

    Each document's ids end with ``end_id``; a null or empty text has only
    that. Rows without an id come first. Rows that repeat an id are told apart
    by ``copy``, which counts from 0 in the order of their texts. An empty
    table writes no files.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    folder = full_uri(docs.sparkSession, folder)
    system, path = open_folder(folder)
    system.create_dir(path)
    width = id_width(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(definition, remember=200_000_000), TaskContext.get().partitionId()
        rows: list[pa.RecordBatch] = []

        def parts() -> Iterator[bytes]:
            last, copy, position = object(), 0, 0
            for batch in column_chunks(batches):
                ids, counts = encoder.encode_column(batch.column("text"))
                ends = np.cumsum(counts)
                yield np.insert(ids, ends, end_id).astype(f"<u{width}").tobytes()
                copies = []
                for doc in batch.column("doc_id").to_pylist():
                    copy = copy + 1 if doc == last else 0
                    last = doc
                    copies.append(copy)
                n = counts + 1
                places = position + np.cumsum(n) - n
                position = int(places[-1] + n[-1])
                rows.append(pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(copies, pa.int32()), pa.array(np.full(len(n), shard), pa.int32()), pa.array(places, pa.int64()), pa.array(n, pa.int64())],
                    ["doc_id", "copy", "shard", "position", "n_tokens"],
                ))

        write_file(folder, f"ids-{shard:06d}.bin", parts())
        yield from rows

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = kept(ordered.mapInArrow(write, "doc_id long, copy int, shard int, position long, n_tokens long"))
    shards = written.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = written.join(small(kept(shards.select("shard", before.alias("before")))), "shard")
    buckets = written.count() // BUCKET_KEYS + 1

    def index(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        hashing = PerfectHash.of(keys)
        slot = np.argsort(hashing.numbers(keys))
        columns = {c: table.column(c).to_numpy()[slot] for c in ("shard", "position", "n_tokens", "start")}
        bits = {f"level{k}": np.packbits(b) for k, b in enumerate(hashing.levels)}
        sizes = np.array([len(b) for b in hashing.levels])
        buffer = io.BytesIO()
        np.savez(buffer, sizes=sizes, fingerprint=fingerprints(keys)[slot], **columns, **bits)
        bucket = table.column("bucket")[0].as_py()
        write_file(folder, f"index-{bucket:06d}.npz", iter([buffer.getvalue()]))
        return pa.table({"bucket": pa.array([bucket], pa.int32())})

    entries = placed.select(key_hash().alias("key"), "shard", "position", "n_tokens", (F.col("before") + F.col("position")).alias("start"))
    kept(entries.withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int")).groupBy("bucket").applyInArrow(index, "bucket int"))
    write_file(folder, "layout.txt", iter([f"{buckets} {width}".encode()]))
    return written.select("doc_id", "copy")


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ GOLDEN) >> np.uint64(32)).astype(np.uint32)


def id_width(definition: str) -> int:
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Look up documents (``doc_id``, ``copy``) in the files.

    Returns ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers. Keys that aren't
    stored give no row. Files are read in slices, so a task never holds a whole one.
    """
    folder = full_uri(keys.sparkSession, folder)
    system, path = open_folder(folder)
    with system.open_input_stream(f"{path}/layout.txt") as file:
        buckets, width = map(int, file.read().split())

    def find(table: pa.Table) -> pa.Table:
        system, path = open_folder(folder)
        with system.open_input_file(f"{path}/index-{table.column('bucket')[0].as_py():06d}.npz") as file:
            stored = np.load(io.BytesIO(file.read()))
        hashing = PerfectHash([np.unpackbits(stored[f"level{k}"], count=n).astype(bool) for k, n in enumerate(stored["sizes"].tolist())])
        wanted = table.column("key").to_numpy().view(np.uint64)
        slot = hashing.numbers(wanted)
        good = (slot >= 0) & (stored["fingerprint"][slot] == fingerprints(wanted))
        found = {c: pa.array(stored[c][slot[good]]) for c in ("shard", "position", "n_tokens", "start")}
        return pa.table({"doc_id": table.column("doc_id").filter(pa.array(good)), **found})

    def read(table: pa.Table) -> pa.Table:
        system, path = open_folder(folder)
        ids = []
        with system.open_input_file(f"{path}/ids-{table.column('shard')[0].as_py():06d}.bin") as file:
            for position, n in zip(table.column("position").to_pylist(), table.column("n_tokens").to_pylist(), strict=True):
                file.seek(position * width)
                ids.append(np.frombuffer(file.read(n * width), f"<u{width}").astype("<u4").tobytes())
        return table.select(["doc_id", "start", "n_tokens"]).append_column("ids", pa.array(ids, pa.binary()))

    asked = keys.select("doc_id", key_hash().alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("int"))
    places = asked.groupBy("bucket").applyInArrow(find, "doc_id long, shard int, position long, n_tokens long, start long")
    places = places.withColumn("slice", F.floor(F.col("position") / SLICE_IDS))
    return places.groupBy("shard", "slice").applyInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files in the shared folder, read them back and sum them up."""
    folder = work_folder(spark, "tokens")
    keys = write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder, end_id=2)
    return read_tokens(keys, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
