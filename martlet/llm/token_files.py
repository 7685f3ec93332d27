"""Token ids on disk: frequency-ranked, one to four bytes an id.

A file is a run of self-contained blocks.  Each block lists its ids by falling
frequency and stores the ranks, so that most take one byte.  The number of
bytes of four ranks stands in one control byte, apart from the rank bytes;
a 256-row table turns control bytes into byte masks, with which numpy decodes a
whole block at once.  Files follow ascending document ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.store import fresh_folder, id_and_text, open_store, read_columns, slices, write_and_reread
from martlet.llm.tokens import encoder, tokenizer_file

HEADER = struct.Struct("<4sQQQQ")  # mark, documents, ids, distinct ids, rank bytes
MARK = b"FRV1"
#: For each control byte and each of its four ranks: which of four bytes are stored.
STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
FILES = "part int, path string, n_docs long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def encode_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block: the documents' ids (null allowed), their token counts, the id table, control and rank bytes."""
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[table] = np.arange(len(table))
    ranks = rank[ids]
    extra = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    extra[:len(ids)] = (ranks > 0xFF).view(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[STORED[control].reshape(-1, 4)[:len(ids)]]
    return b"".join([HEADER.pack(MARK, len(doc_ids), len(ids), len(table), len(data)),
                     doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
                     doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(),
                     lengths.astype("<i8").tobytes(), table.tobytes(), control.tobytes(), data.tobytes()])


def decode_blocks(stream) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token counts and ids of each block of an open file."""
    while head := stream.read(HEADER.size):
        mark, n_docs, n_ids, n_table, n_data = HEADER.unpack(head)
        if mark != MARK:
            raise ValueError("not a token file, or a damaged one")
        read = lambda dtype, n: np.frombuffer(stream.read(n * np.dtype(dtype).itemsize), dtype)
        doc_ids, valid, lengths = read("<i8", n_docs), read("u1", n_docs), read("<i8", n_docs)
        table, control, data = read("<u4", n_table), read("u1", -(-n_ids // 4)), read("u1", n_data)
        ranks = np.zeros((n_ids, 4), np.uint8)
        ranks[STORED[control].reshape(-1, 4)[:n_ids]] = data
        yield pa.array(doc_ids, mask=valid == 0), lengths, table[ranks.view("<u4").ravel()]


def write_token_files(df: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and write the ids in ascending document order.

    Returns the list of files (part, path, n_docs, n_ids), ``part`` rising with
    the document ids.  Null texts are empty documents and null ids come first;
    rows that share an id stay separate documents, ordered by their text's hash.
    A retried task writes another file, and only the files listed count.
    """
    folder = fresh_folder(df.sparkSession, "token-files")
    rows = id_and_text(df, id_col, text_col)
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches):
        enc, part = encoder(tokenizer), TaskContext.get().partitionId()
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, n_docs, n_ids, out = f"part-{part:06d}-{uuid.uuid4().hex}.ids", 0, 0, None
        for batch in slices(batches):
            out = out or store.open_output_stream(f"{path}/{name}")
            ids, lengths = enc.encode(batch.column("text"), end_id)
            out.write(encode_block(batch.column("doc_id"), lengths, ids))
            n_docs, n_ids = n_docs + len(lengths), n_ids + len(ids)
        if out:
            out.close()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]),
                                   pa.array([n_docs]), pa.array([n_ids])], names=["part", "path", "n_docs", "n_ids"])

    return write_and_reread(rows.mapInArrow(write, FILES), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of written files: id, number of ids before it, token count, ids as 32-bit little-endian."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = files.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def read(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                store, path = open_store(path)
                with store.open_input_stream(path) as stream:
                    for doc_ids, lengths, ids in decode_blocks(stream):
                        ends = np.cumsum(lengths)
                        offsets = pa.array(np.append(0, ends * 4).astype(np.int32), pa.int32())
                        data = pa.Array.from_buffers(pa.binary(), len(lengths),
                                                     [None, offsets.buffers()[1], pa.py_buffer(ids)])
                        yield pa.record_batch([doc_ids, pa.array(first + ends - lengths), pa.array(lengths), data],
                                              names=["doc_id", "start", "n_tokens", "ids"])
                        first += len(ids)

    return placed.repartition(tasks, "part").mapInArrow(read, DOCUMENTS)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and check them in: place, length and CRC-32 of each one's ids."""
    files = write_token_files(read_columns(spark, root, "documents", ["doc_id", "text"]),
                              tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
