"""Texts as flat bytes: helpers for Arrow string columns inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` (without nulls), and where each begins and the last ends."""
    ends = np.frombuffer(texts.buffers()[1] or b"\0\0\0\0", np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``size`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(np.append(0, pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def encode_parts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Numbers for the parts of ``data`` between every two places of ``at``, and the distinct parts they stand for."""
    if len(at) < 2:
        return np.empty(0, np.int32), []
    data, at = np.ascontiguousarray(data), at.astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
    ends = np.frombuffer(parts.dictionary.buffers()[1], np.int32)[: len(parts.dictionary) + 1].tolist()
    values = parts.dictionary.buffers()[2].to_pybytes()
    return parts.indices.to_numpy(), [values[a:b] for a, b in zip(ends, ends[1:])]


_OTHER, _LETTER, _DIGIT, _MARK, _QUOTE, _SPACE, _BREAK = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for b in range(33, 127):
        kinds[b] = _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK
    kinds[ord("'")], kinds[ord(" ")], kinds[ord("\n")] = _QUOTE, _SPACE, _BREAK
    return kinds


def _cuts() -> np.ndarray:
    """Pairs of kinds between which the split pattern always starts a new match."""
    cut = np.zeros((7, 7), bool)
    for left in (_LETTER, _DIGIT, _MARK):
        cut[left, [k for k in (_LETTER, _DIGIT, _MARK, _QUOTE) if k != left]] = True
    cut[_MARK, _QUOTE] = False
    cut[[_LETTER, _DIGIT, _MARK, _QUOTE], _SPACE] = cut[[_LETTER, _DIGIT, _MARK, _QUOTE], _BREAK] = True
    return cut


_KINDS, _CUTS = _byte_kinds(), _cuts()
#: Pieces that are looked up at a time.
_RUN = 1 << 21


def piece_starts(text: np.ndarray) -> np.ndarray:
    """True where UTF-8 bytes can be cut without changing the ids.

    Byte-level vocabularies cut texts into runs of letters, digits or marks, each
    with one leading space.  Where a byte's kind is in doubt there is no cut: the
    tokenizer then finds the runs itself.
    """
    kinds = _KINDS[text]
    accented = np.flatnonzero(text[:-1] == 0xC3)  # Latin letters, but for the signs of multiplication and division
    accented = accented[(text[accented + 1] != 0x97) & (text[accented + 1] != 0xB7)]
    kinds[accented] = kinds[accented + 1] = _LETTER
    starts = np.zeros(len(text), bool)
    starts[1:] = _CUTS[kinds[:-1], kinds[1:]]
    # one line break between two other characters stands alone
    sound = (kinds != _OTHER) & (kinds < _SPACE)
    starts[2:] |= sound[:-2] & (kinds[1:-1] == _BREAK) & sound[2:]
    return starts


def ids_of_texts(texts: pa.Array, ids_of: Callable[[list[bytes]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of ``texts`` (without nulls), and the number of ids before each text and at the end.

    ``ids_of`` gives the ids of distinct pieces of text, packed as little-endian 32-bit numbers.
    """
    data, ends = flat_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    starts = piece_starts(data)
    starts[ends[ends < len(data)]] = True
    at = np.append(np.flatnonzero(starts), len(data))
    out, sizes = [], []
    for i in range(0, len(at) - 1, _RUN):
        run = at[i : i + _RUN + 1]
        codes, pieces = encode_parts(data[run[0] : run[-1]], run - run[0])
        ids = ids_of(pieces)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        own = lengths[codes]
        shift = (np.cumsum(lengths) - lengths)[codes] - (np.cumsum(own) - own)
        out.append(np.frombuffer(b"".join(ids), "<u4")[np.arange(own.sum()) + np.repeat(shift, own)])
        sizes.append(own)
    before = np.append(0, np.cumsum(np.concatenate(sizes)))
    return np.concatenate(out), before[np.searchsorted(at, ends)]
