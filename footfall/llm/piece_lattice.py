"""What a task needs to know of a SentencePiece model: its pieces, and the paths that they form through a chunk."""

import re
from functools import cached_property
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from footfall.llm.arrays import Ragged, sizes_to_offsets
from footfall.llm.text import to_utf8_bytes

SPACE = "▁"
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
# Protocol-buffer fields that, appended to a model, empty its character map and turn off its dummy prefix and its
# removal of spaces.
IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")

Span = tuple[int, int]


class PieceModel:
    """A model whose pieces do not span words, and which spells unknown characters in bytes."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._whole = SentencePieceProcessor(model_proto=serialized)
        self._bare = SentencePieceProcessor(
            model_proto=serialized + IDENTITY_NORMALIZER_SPEC
        )
        ids = list(range(self._bare.vocab_size()))
        self.scores, self._pieces = np.array(
            self._bare.get_score(ids)
        ), self._bare.id_to_piece(ids)
        special = map(
            any,
            zip(
                self._bare.is_byte(ids),
                self._bare.is_control(ids),
                self._bare.is_unknown(ids),
            ),
        )
        self.ids = {
            piece: number
            for number, (piece, skip) in enumerate(zip(self._pieces, special))
            if not skip
        }
        self.longest = max(map(len, self.ids))
        if any(map(WORD_START.search, self.ids)) or not any(self._bare.is_byte(ids)):
            raise ValueError(
                "The model must split at white space and have byte fallback."
            )

    def __reduce__(self) -> tuple:
        return type(self), (self._serialized,)

    def normalise(self, text: str) -> str:
        return self._whole.normalize(text)

    def encode(self, normalised: pa.Array) -> pa.Array:
        """The ids of each normalised text. No piece spans words, so each distinct word is segmented once."""
        texts = to_utf8_bytes(normalised)
        data, first, second, third = texts.values, *SPACE.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        starts = np.sort(
            np.concatenate([spaces[np.diff(spaces, prepend=-4) > 3], texts.offsets]),
            kind="stable",
        )
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        segmented = self._bare.encode(words.dictionary.to_pylist(), num_threads=1)
        known = Ragged(
            np.fromiter(chain.from_iterable(segmented), np.int32),
            sizes_to_offsets(list(map(len, segmented))),
        )
        ids = known.to_arrow().take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(starts, texts.offsets)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids. Null and unknown numbers spell nothing."""
        rows = Ragged.from_arrow(ids)
        numbers = np.where(
            (rows.values >= 0) & (rows.values < len(self._pieces)),
            rows.values,
            len(self._pieces),
        )
        spelt = pa.ListArray.from_arrays(
            rows.offsets, self._spellings.take(numbers.astype(np.int32, copy=False))
        )
        prefix = self.normalise("a").removesuffix("a").replace(SPACE, " ")
        texts = pc.binary_join(spelt, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace").removeprefix(prefix) for text in texts],
            pa.string(),
        )

    def states(self, window: str, position: int) -> list[Span]:
        """The spans of the pieces that can cover a position. At the end of the text, the only state is empty."""
        if position == len(window):
            return [(position, position)]
        starts = range(max(position - self.longest + 1, 0), position + 1)
        spans = product(
            starts, range(position + 1, min(position + self.longest, len(window)) + 1)
        )
        return [
            (start, end)
            for start, end in spans
            if end - start == 1 or window[start:end] in self.ids
        ]

    def transfer_matrix(self, window: str, start: int, end: int) -> np.ndarray:
        """The score of the model's path from each state at `start` to each at `end`, up to a constant, or -inf.

        Any stretch of a segmentation is also the segmentation of its own text. Conversely, a chain of such stretches
        that overlap in one piece is the segmentation of the whole. So a path leads from one state to another just if
        the text that they enclose is segmented with the one first and the other last.
        """
        entries = self.states(window, start)
        exits = self.states(window, end)
        # All paths agree between the first and the last word start, so that part is left out.
        cuts = [
            cut.start()
            for cut in WORD_START.finditer(
                window, start + self.longest, max(end - self.longest, 0)
            )
        ]
        paths = {}
        for first, last in product(
            {span[0] for span in entries}, {span[1] for span in exits}
        ):
            text = (
                window[first : cuts[0]] + window[cuts[-1] : last]
                if cuts
                else window[first:last]
            )
            paths[first, last] = self._bare.encode(text)

        matrix = np.full((len(entries), len(exits)), -np.inf)
        for (row, before), (column, after) in product(
            enumerate(entries), enumerate(exits)
        ):
            head = self._ids_of(window[slice(*before)])
            tail = self._ids_of(window[slice(*after)])
            path = paths[before[0], after[1]]
            own = len(path) - len(tail)
            if path[: len(head)] == head and path[own:] == tail:
                matrix[row, column] = self.scores[path[:own]].sum()
        return matrix

    def _ids_of(self, symbol: str) -> list[int]:
        return [self.ids[symbol]] if symbol in self.ids else self._bare.encode(symbol)

    @cached_property
    def _spellings(self) -> pa.Array:
        """The bytes of each id, and then none."""

        def spell(number: int, piece: str) -> bytes:
            if self._bare.is_byte(number):
                return bytes([int(piece.strip("<>"), 16)])
            return (
                piece.replace(SPACE, " ")
                if piece in self.ids
                else self._bare.decode([number])
            ).encode()

        return pa.array(
            [*(spell(*entry) for entry in enumerate(self._pieces)), b""], pa.binary()
        )
