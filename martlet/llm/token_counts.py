"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks.  Two neighbouring chunks are
joined at a place inside their overlap where both start a token and where a
space follows a non-space character: no token can span such a place and nothing
left of it changes what follows, so the spliced ids are those of the whole text.
If an overlap holds no such place, it is widened until it does or the text ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from martlet.llm.store import id_and_text, read_columns, slices
from martlet.llm.tokens import UnitEncoder, encoder, tokenizer_file

COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def common_start(left: np.ndarray, right: np.ndarray, overlap: bytes, least: int) -> int | None:
    """First byte of ``overlap`` from ``least`` on where both sides start a token after the end of a word."""
    both = np.intersect1d(left, right)
    both = both[(both > 0) & (both >= least) & (both < len(overlap))]
    data = np.frombuffer(overlap, np.uint8)
    before, at = data[both - 1], data[both]
    safe = both[(before > 32) & (before < 127) & ((at == 32) | (at >= 9) & (at <= 13))]
    return int(safe[0]) if len(safe) else None


def encode_long(enc: UnitEncoder, texts: list[str], chunk: int, overlap: int) -> list[np.ndarray]:
    """The ids of long texts from chunks of ``chunk`` characters that overlap their successors."""
    def encoded(parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each part the bytes at which its tokens start, and the ids."""
        ids, counts = enc.encode(pa.array(parts))
        split = np.split(ids, np.cumsum(counts)[:-1])
        return [(np.cumsum(size) - size, x) for x in split for size in [enc.byte_lengths[x]]]

    parts = [[text[a:a + chunk + overlap] for a in range(0, len(text), chunk)] for text in texts]
    chunks = iter(encoded([part for own in parts for part in own]))
    return [_spliced(encoded, text, [next(chunks) for _ in own], chunk, overlap) for text, own in zip(texts, parts)]


def _spliced(encoded, text: str, chunks: list, chunk: int, overlap: int) -> np.ndarray:
    starts, ids = chunks[0]
    found, skipped = [], 0  # skipped: bytes of the present chunk that its predecessors have covered
    for k, following in enumerate(chunks[1:], 1):
        after, wide = k * chunk, overlap
        offset = len(text[after - chunk:after].encode())
        while (cut := common_start(starts - offset, following[0], text[after:after + wide].encode(),
                                   skipped - offset)) is None:
            if after + wide >= len(text):
                return np.concatenate([*found, ids[starts >= skipped]])
            wide *= 2
            (starts, ids), following = encoded([text[after - chunk:after + wide], text[after:after + chunk + wide]])
        found.append(ids[(starts >= skipped) & (starts < offset + cut)])
        (starts, ids), skipped = following, cut
    return np.concatenate([*found, ids[starts >= skipped]])


def count_tokens(df: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = 1 << 15, overlap: int = 256) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer file.  A null text counts
    as empty; repeated rows each get their row; other columns are not read.
    """
    def count(batches):
        enc = encoder(tokenizer)
        for batch in slices(batches):
            texts = batch.column("text").fill_null("")
            long = pc.greater(pc.utf8_length(texts), chunk + overlap).to_numpy(zero_copy_only=False)
            _, n = enc.encode(pc.if_else(pa.array(long), "", texts))
            if long.any():
                n[long] = [len(x) for x in encode_long(enc, texts.filter(pa.array(long)).to_pylist(), chunk, overlap)]
            yield pa.record_batch([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                                   pa.array(n, pa.int64()), pa.array(n > limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(df, id_col, text_col).mapInArrow(count, COUNTS)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary, against a 512-token context."""
    return count_tokens(read_columns(spark, root, "documents", ["doc_id", "text"]),
                        tokenizer_file("byte_bpe_50k.json"), limit=512)
