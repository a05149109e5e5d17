"""Cost-balanced packing of documents into fixed-length training sequences.

Each window of documents is packed where it is read, without a shuffle. Whole
stretches of ``length`` tokens become sequences of their own. What is left of
the documents is sorted by descending cost (a linear part plus a quadratic
attention part) and each goes to the lowest-cost sequence with room for it;
those that fit nowhere are cut to fill the gaps. A sequence left unfilled is
carried into the next window, so a task pads one sequence at most.

Null texts are empty documents of one end token; repeated rows are packed once
each; an empty table gives no pieces; further columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.tokens import shared_encoder


def cost(tokens: int, length: int) -> float:
    """Linear work plus attention work, which equal each other at a full sequence."""
    return tokens / length + (tokens / length) ** 2


def assign(sizes: list[int], room: list[int], length: int
           ) -> list[tuple[int, int, int, int]]:
    """Place items into sequences with the given free room, which must hold them all.

    Returns (item, start, size, sequence): each item whole where it fits, cut
    where it fits nowhere.
    """
    free, out, late = np.array(room), [], []
    load = np.array([cost(length - r, length) if r else np.inf for r in room])
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, s = sizes[item], int(load.argmin())
        if free[s] < size:  # the cheapest sequence of all is too full: find the cheapest with room
            fits = np.flatnonzero(free >= size)
            if not len(fits):
                late.append(item)
                continue
            s = int(fits[load[fits].argmin()])
        out.append((item, 0, size, s))
        free[s] -= size
        load[s] = load[s] + cost(size, length) if free[s] else np.inf
    free = free.tolist()
    gaps = iter([s for s, r in enumerate(free) if r])
    s = next(gaps, None)
    for item in late:
        done = 0
        while done < sizes[item]:
            while free[s] == 0:
                s = next(gaps)
            part = min(free[s], sizes[item] - done)
            out.append((item, done, part, s))
            free[s] -= part
            done += part
    return out


def pack(docs: DataFrame, spec: str, end_id: int, length: int = 1024, window: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its sequence and place there."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches):
        from pyspark import TaskContext
        encoder, end = shared_encoder(spec), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        open_id, open_used = next_id, 0
        next_id += 1
        for big in batches:
            for at in range(0, big.num_rows, window):
                batch = big.slice(at, window)
                ids = [encoder.encode(t) + end for t in batch.column(1).to_pylist()]
                doc, n, rows = batch.column(0).to_pylist(), [len(x) // 4 for x in ids], []

                def piece(d, start, size, sequence, offset):
                    rows.append((doc[d], start, size, zlib.crc32(ids[d][4 * start:4 * (start + size)]),
                                 n[d], sequence, offset))

                for d, total in enumerate(n):
                    for start in range(0, total - length + 1, length):
                        piece(d, start, length, next_id, 0)
                        next_id += 1
                left = [d for d in range(len(n)) if n[d] % length]
                sizes = [n[d] % length for d in left]
                extra = max(0, -(-(sum(sizes) - (length - open_used)) // length))
                # The last sequence gets only what remains, so that all others fill up.
                last = sum(sizes) - (length - open_used) - (extra - 1) * length if extra else 0
                room = ([length - open_used if extra else sum(sizes)]
                        + [length] * (extra - 1) + ([last] if extra else []))
                target = [open_id, *range(next_id, next_id + extra)]
                next_id += extra
                used = [open_used] + [0] * extra
                for item, start, size, s in assign(sizes, room, length):
                    d = left[item]
                    piece(d, n[d] - sizes[item] + start, size, target[s], used[s])
                    used[s] += size
                open_id, open_used = target[-1], used[-1]
                if open_used == length:
                    open_id, open_used, next_id = next_id, 0, next_id + 1
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return (docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
            .mapInArrow(run, ", ".join(f"{c} long" for c in names)))
