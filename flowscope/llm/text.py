"""Arrow helpers that the text operators share: bounded slices, word splitting, run-wise encoding."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 12 << 20
"""Text bytes that a task works on at once; a longer text makes a slice of its own."""

_LOWER_AND_SPACES = bytes.maketrans(
    bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b"     "
)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold at most ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_texts(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch, null read as empty."""
    return pc.fill_null(batch.column(column), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def lowered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, A-Z lower-cased, and the bounds of each text's words."""
    flat, bounds = text_bytes(texts)
    data = flat.tobytes().translate(_LOWER_AND_SPACES)
    clean = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    runs = pc.split_pattern(clean, " ")
    words = runs.flatten()
    filled = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))]).astype(np.int64)
    return words.filter(filled), kept[ends]


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the stretches ``flat[starts[p] : starts[p] + sizes[p]]`` for p in picks; also their bounds."""
    lengths = sizes[picks]
    bounds = np.zeros(len(picks) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    take = np.repeat((starts[picks] - bounds[:-1]).astype(np.int64), lengths)
    take += np.arange(len(take))
    return flat[take], bounds


def _byte_classes(together: str) -> np.ndarray:
    """0 for bytes that never end a run, 1 for letters, 2 for punctuation, 3 for a space."""
    classes = np.zeros(256, np.uint8)
    classes[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = 2
    classes[[ord(c) for c in together if ord(c) < 128]] = 0
    classes[[*range(65, 91), *range(97, 123)]] = 1
    classes[32] = 3
    return classes


class RunEncoder:
    """Encodes whole texts by encoding each distinct run of characters only once.

    Runs are cut where word-splitting tokenizers always start a new piece: between an ASCII letter
    and punctuation, and before a space that a visible character follows. ``together`` holds the
    characters of special tokens, which stay whole. ``encode_many`` turns strings into little-endian
    32-bit ids. Up to ``known_size`` runs are remembered from one call to the next.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], together: str = "", known_size: int = 1_500_000):
        self.encode_many, self.known_size = encode_many, known_size
        self.classes = _byte_classes(together)
        #: White space, and first bytes of characters that may be white space, after which a space stays in its run.
        self.visible = np.ones(256, bool)
        self.visible[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = False
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.flat, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int32)

    def runs(self, flat: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The runs of all texts, and the bounds of each text's runs."""
        kinds = self.classes[flat]
        cut = np.zeros(len(flat), bool)
        cut[1:] = (kinds[1:] ^ kinds[:-1] == 3) & (kinds[1:] != 3) & (kinds[:-1] != 3)
        cut[:-1] |= (kinds[:-1] == 3) & self.visible[flat[1:]]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(flat)).astype(np.int32)
        return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(flat)), np.searchsorted(starts, bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text's ids."""
        runs, bounds = self.runs(*text_bytes(texts))
        coded = runs.dictionary_encode()
        places = pc.index_in(coded.dictionary, value_set=self.known)
        if places.null_count:
            if len(self.known) + places.null_count > self.known_size:
                self.forget()
                places = pa.nulls(len(coded.dictionary), pa.int32())
            new = coded.dictionary.filter(pc.is_null(places))
            values = self.encode_many(new.to_pylist())
            places = places.to_numpy(zero_copy_only=False).copy()
            places[np.isnan(places)] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.sizes = np.append(self.sizes, np.fromiter(map(len, values), np.int32, len(values)) // 4)
            self.flat = np.append(self.flat, np.frombuffer(b"".join(values), "<u4"))
        else:
            places = places.to_numpy(zero_copy_only=False)
        picks = places.astype(np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
        sizes = self.sizes.astype(np.int64)
        ids, ends = gathered(self.flat, np.cumsum(sizes) - sizes, sizes, picks)
        return ids, ends[bounds]


@lru_cache(maxsize=4)
def file_encoder(path: str) -> RunEncoder:
    """A run encoder over a ``tokenizers`` JSON file, loaded once per Python worker.

    The file's pre-tokenizer must split words as byte-level ones do, keeping or dropping white space.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_many(strings: list[str]) -> list[bytes]:
        found: list[bytes] = []
        for i in range(0, len(strings), 20_000):
            part = tokenizer.encode_batch_fast(strings[i : i + 20_000], add_special_tokens=False)
            found += [array("I", e.ids).tobytes() for e in part]
        return found

    return RunEncoder(encode_many, "".join(t.content for t in tokenizer.get_added_tokens_decoder().values()))
