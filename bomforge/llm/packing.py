"""Pack documents into as few training sequences as possible, by bin completion.

Each sequence is built around the largest piece still unpacked. The fillings
that could complete it are enumerated, leaving out those that another filling
dominates, and tried in order of waste. A branch ends when its waste so far
rules out a packing with fewer sequences than the best one known, which at
first is best-fit decreasing.

Pieces are dealt by length into blocks of about ``BLOCK_PIECES``, so that each
block gets its share of every length, and each block is packed by one task.
Blocks may each need a few sequences more than a packing of everything at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomforge.llm.storage import checkpointed
from bomforge.llm.tokens import token_pieces

BLOCK_PIECES = 8192
# The search of one block visits this many sequences for each piece at most,
# and finds the fillings of a sequence in this many steps; all pieces are packed
# either way.
VISITS_PER_PIECE = 2
FILLING_STEPS = 200


class Supply:
    """Counts of unpacked pieces by length, with the lengths in stock as bits."""

    def __init__(self, lengths: list[int], capacity: int):
        self.count = [0] * (capacity + 1)
        self.bits = 0
        for n in lengths:
            self.put(n)

    def put(self, n: int) -> None:
        self.count[n] += 1
        self.bits |= 1 << n

    def take(self, n: int) -> None:
        self.count[n] -= 1
        if not self.count[n]:
            self.bits ^= 1 << n

    def largest(self, at_most: int) -> int:
        """The longest length in stock up to ``at_most``, or 0."""
        return (self.bits & ((2 << at_most) - 1)).bit_length() - 1 if at_most > 0 and self.bits else 0


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest sequence that still has room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for n in sorted(lengths, reverse=True):
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(n)
        by_room[room - n].append(at)
        rooms |= 1 << (room - n)
    return bins


def fillings(supply: Supply, room: int, most_waste: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room`` that waste at most ``most_waste``, least waste first.

    A filling is dominated if one longer piece could take the place of several
    of its pieces; so after the longest piece that fits, only fillings with a
    larger sum are of interest.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    steps, single = 0, supply.largest(room)

    def extend(left: int, longest: int, chosen: tuple[int, ...]) -> bool:
        """Whether the search may stop: an exact fit was found, or the steps are used up."""
        nonlocal steps
        steps += 1
        n = supply.largest(min(left, longest))
        if n <= 0:
            if left <= most_waste and (len(chosen) < 2 or room - left > single):
                found.append((left, chosen))
            return left == 0 or steps >= FILLING_STEPS
        while n > 0:
            supply.take(n)
            stop = extend(left - n, n, (*chosen, n))
            supply.put(n)
            if stop:
                return True
            n = supply.largest(n - 1)
        return False

    extend(room, room, ())
    return [pieces for _, pieces in sorted(found, key=lambda f: (f[0], len(f[1])))]


def complete_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences, as lists of lengths from 1 to ``capacity``, that hold every given length once."""
    best = best_fit_decreasing(lengths, capacity)
    total = sum(lengths)
    fewest = -(-total // capacity)
    visits = VISITS_PER_PIECE * len(lengths)
    while len(best) > fewest and visits > 0:
        supply = Supply(lengths, capacity)
        spare = (len(best) - 1) * capacity - total
        # One entry for each sequence: its pieces, its waste, and the fillings not yet tried.
        path: list[tuple[tuple[int, ...], int, Iterator[tuple[int, ...]]]] = []
        options, head = None, 0
        while supply.bits and visits > 0:
            visits -= 1
            if options is None:
                head = supply.largest(capacity)
                supply.take(head)
                options = iter(fillings(supply, capacity - head, spare))
            chosen = next(options, None)
            if chosen is None:
                supply.put(head)
                if not path:
                    return best
                pieces, waste, options = path.pop()
                spare += waste
                head = pieces[0]
                for n in pieces[1:]:
                    supply.put(n)
                continue
            for n in chosen:
                supply.take(n)
            waste = capacity - head - sum(chosen)
            spare -= waste
            path.append(((head, *chosen), waste, options))
            options = None
        if supply.bits:
            break
        best = [list(pieces) for pieces, _, _ in path]
    return best


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add sequence_id and offset: every row's place in a sequence of at most ``capacity`` tokens.

    Each row must have a length from 1 to ``capacity``; equal rows are packed
    one by one. Sequence ids are unique, not dense; offsets leave no gaps. An
    empty table stays empty.
    """
    rows = checkpointed(pieces)
    blocks = max(1, -(-rows.count() // BLOCK_PIECES))
    # Each stored partition deals its pieces in turn, longest first, from a block of its own. Ties
    # follow the stored order, so that a task run again deals alike.
    turn = F.monotonically_increasing_id() + F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(blocks))
    dealt = rows.sortWithinPartitions(F.desc(length_col), F.monotonically_increasing_id()).withColumn(
        "_block", F.pmod(turn, F.lit(blocks)))

    def place(block: pd.DataFrame) -> pd.DataFrame:
        lengths = block[length_col].to_numpy()
        waiting: dict[int, list[int]] = defaultdict(list)
        for row, n in enumerate(lengths.tolist()):
            waiting[n].append(row)
        sequence = np.zeros(len(block), dtype="int64")
        offset = np.zeros(len(block), dtype="int64")
        base = int(block["_block"].iloc[0]) << 32
        for k, bin_ in enumerate(complete_bins(lengths.tolist(), capacity)):
            at = 0
            for n in bin_:
                row = waiting[n].pop()
                sequence[row], offset[row] = base + k, at
                at += n
        return block.drop(columns="_block").assign(sequence_id=sequence, offset=offset)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_block").applyInPandas(place, f"{names}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, *,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them; only those longer than a sequence are cut.

    Returns one row for each piece: its id, piece, start, length, ids_crc32,
    sequence_id and offset.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity, id_col=id_col, text_col=text_col), capacity)
