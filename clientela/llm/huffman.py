"""Canonical Huffman codes of limited length over integer symbols, coded and decoded as arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Symbols between two recorded bit offsets; decoding runs all such stretches of a block side by side.
STRETCH = 256
#: A code and its offset within a byte fit in 32 bits.
MAX_BITS = 24


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Length of the code of every symbol (0 where the count is 0) with the least total length.

    Packages of the lightest items are formed ``limit`` times; a symbol's length
    is the number of packages that need it.  ``limit`` grows where it can't
    hold all symbols.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    if limit > MAX_BITS:
        raise ValueError("too many symbols for a code")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    items, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((leaves, packages))
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        is_leaf.append(rank < len(leaves))
    wanted = 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        own = int(flags[:wanted].sum())
        lengths[order[:own]] += 1
        wanted = 2 * (wanted - own)
    return lengths


@dataclass(frozen=True)
class Code:
    """The canonical code with the given lengths: codes by symbol, and the symbol for every run of ``bits`` bits."""

    lengths: np.ndarray
    codes: np.ndarray
    symbol_at: np.ndarray
    length_at: np.ndarray
    bits: int


def canonical_code(lengths: np.ndarray) -> Code:
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    bits = int(lengths.max(initial=1))
    room = 1 << (bits - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(room) - room) >> (bits - lengths[order].astype(np.int64))
    pad = (1 << bits) - int(room.sum())
    symbol_at = np.append(np.repeat(order, room), np.zeros(pad, np.int64)).astype(np.uint32)
    length_at = np.append(np.repeat(lengths[order], room), np.ones(pad, np.uint8)).astype(np.int64)
    return Code(lengths, codes, symbol_at, length_at, bits)


def encode(symbols: np.ndarray, sizes: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code runs of ``sizes`` symbols, each from a byte of its own on.

    Returns the bytes, the first byte of every run (and the end), and the bit offset of
    every symbol within its run.
    """
    lengths = code.lengths[symbols].astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    run_bits = np.diff(ends[firsts])
    run_bytes = np.concatenate(([0], np.cumsum((run_bits + 7) // 8)))
    offsets = ends[:-1] - np.repeat(ends[firsts[:-1]], sizes)
    place = offsets + np.repeat(run_bytes[:-1] * 8, sizes)
    codes, word = code.codes[symbols], place >> 6
    room = 64 - (place & 63) - lengths
    out = np.zeros((run_bytes[-1] >> 3) + 2, np.uint64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    fitted = np.where(room < 0, codes >> np.maximum(-room, 0).astype(np.uint64), codes << np.maximum(room, 0).astype(np.uint64))
    out[word[starts]] = np.bitwise_or.reduceat(fitted, starts)
    # At most one code crosses the end of each 64-bit word; its last bits open the next.
    cut = np.flatnonzero(room < 0)
    out[word[cut] + 1] |= codes[cut] << (64 + room[cut]).astype(np.uint64)
    return out.astype(">u8").view(np.uint8)[: run_bytes[-1]], run_bytes, offsets


def decode(data: bytes, offsets: np.ndarray, sizes: np.ndarray, code: Code) -> np.ndarray:
    """The symbols of stretches that begin at the bit ``offsets`` of ``data`` and hold ``sizes`` symbols, in order."""
    padded = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    order = np.argsort(-sizes, kind="stable")
    place, left = offsets[order].astype(np.int64), sizes[order]
    found = np.zeros((len(sizes), int(sizes.max(initial=0))), np.uint32)
    running = len(sizes)
    for step in range(found.shape[1]):
        running = int(np.searchsorted(-left[:running], -step, side="left"))
        now = place[:running]
        bits = (window[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - code.bits)
        found[order[:running], step] = code.symbol_at[bits]
        now += code.length_at[bits]
    return found[np.arange(found.shape[1]) < sizes[:, None]]
