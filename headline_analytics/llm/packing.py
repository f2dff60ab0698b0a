"""Packing documents into training sequences with few cuts and little padding.

The documents of an input partition form one run of tokens. Sequences end at document ends,
sentence ends or, inside very long sentences, at fixed steps. Dynamic programming picks the
ends that minimise padding plus a penalty per cut document. As padding is linear in the
position of a cut, the best previous cut is the least of `cost + position` in a sliding range,
which a monotone queue keeps at hand. Order is preserved and no row is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.encoding import encoder

SENTENCE_PENALTY = 2
FORCED_PENALTY = 12
FORCED_STEP = 24
BUFFER_IDS = 1 << 19
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "ids binary")


def best_cuts(ends: list[int], penalties: list[int], size: int) -> list[int]:
    """Positions at which sequences end, the last of `ends` included, at least total cost.

    `ends` are ascending positions at most `size` apart (and from 0) where a sequence may end,
    `penalties` what ending there costs. Each sequence also costs its padding up to `size`.
    """
    queue = deque([(0, 0, -1)])  # (cost + position, position, index), keys ascending
    before = []
    for i, (end, penalty) in enumerate(zip(ends, penalties)):
        while queue[0][1] < end - size:
            queue.popleft()
        key, _, j = queue[0]
        before.append(j)
        key += penalty + size
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end, i))
    cuts, i = [], len(ends) - 1
    while i >= 0:
        cuts.append(ends[i])
        i = before[i]
    return cuts[::-1]


def possible_ends(ids: np.ndarray, stops: np.ndarray, doc_ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Where sequences may end in `ids`, and the penalty of each: document ends cost nothing."""
    sentence = np.flatnonzero(stops[ids]) + 1
    ends = np.union1d(sentence, doc_ends)
    gaps = np.diff(ends, prepend=0)
    long = np.flatnonzero(gaps > 2 * FORCED_STEP)
    forced = [np.arange(ends[i] - gaps[i] + FORCED_STEP, ends[i], FORCED_STEP) for i in long]
    penalties = np.where(np.isin(ends, doc_ends), 0, SENTENCE_PENALTY)
    if forced:
        extra = np.concatenate(forced)
        ends, penalties = np.concatenate([ends, extra]), np.concatenate([penalties, np.full(len(extra), FORCED_PENALTY)])
        order = np.argsort(ends, kind="stable")
        ends, penalties = ends[order], penalties[order]
    return ends.tolist(), penalties.tolist()


def last_cuts(start: int, end: int) -> list[int]:
    """Cuts of the last tokens of a partition into sequences of power-of-two lengths."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = 2048,
                   sentence_ends: tuple[str, ...] = (".", "!", "?")) -> DataFrame:
    """Pieces of documents laid out in sequences of at most `size` tokens.

    One row per piece: its document, where it starts there, its length and ids, the tokens of
    the whole document (with `end_id`, which closes each), its sequence and offset there.
    Every token lies in exactly one piece, pieces of a sequence leave no gap, and documents keep
    the order in which they are read. Sequences are meant to be padded to `size`, except those
    whose length is a power of two: only the last tokens of each input partition form these.
    A NULL or empty text gives its end id alone; repeated rows are packed as often as they occur.
    """
    end = np.uint32(end_id).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_json)
        stop_ids = [np.frombuffer(coder.encode(s), np.uint32) for s in sentence_ends]
        stops = np.zeros(1 << 16, bool)
        stops[[s[0] for s in stop_ids if len(s) == 1 and s[0] < len(stops)]] = True
        sequence = TaskContext.get().partitionId() << 32
        docs_held: list[list] = []  # doc_id, ids not yet laid out, where they start in it, all its tokens
        held = 0

        def lay_out(last: bool) -> pa.RecordBatch:
            nonlocal docs_held, held, sequence
            joined = b"".join(d[1] for d in docs_held)
            ids = np.minimum(np.frombuffer(joined, np.uint32), len(stops) - 1)
            doc_ends = np.cumsum([len(d[1]) // 4 for d in docs_held])
            cuts = best_cuts(*possible_ends(ids, stops, doc_ends), size)
            if last:
                begin = cuts[-2] if len(cuts) > 1 else 0
                cuts = cuts[:-1] + last_cuts(begin, cuts[-1])
            else:
                cuts.pop()  # the last sequence may still grow
            rows, rest, at, k, cut_from = [], [], 0, 0, 0
            for doc_id, own, start, total in docs_held:
                used, length = 0, len(own) // 4
                while used < length and k < len(cuts):
                    take = min(length - used, cuts[k] - at)
                    rows.append((doc_id, start + used, take, total, sequence, at - cut_from, own[4 * used:4 * (used + take)]))
                    used, at = used + take, at + take
                    if at == cuts[k]:
                        cut_from, k, sequence = at, k + 1, sequence + 1
                if used < length:
                    rest.append([doc_id, own[4 * used:], start + used, total])
            docs_held, held = rest, sum(len(d[1]) for d in rest) // 4
            columns = list(zip(*rows)) or [[]] * 7
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)}
                                              | {"ids": pa.array(columns[6], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = coder.encode(text.as_py()) + end
                docs_held.append([doc_id, ids, 0, len(ids) // 4])
                held += len(ids) // 4
                if held >= BUFFER_IDS:
                    yield lay_out(last=False)
        if docs_held:
            yield lay_out(last=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)
