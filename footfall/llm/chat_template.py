"""Chat templates for formatting, tokenizing and parsing conversation turns."""

import base64
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

from tiktoken import Encoding

Turn = tuple[str, str]

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Very long words and whitespace runs are encoded in chunks to avoid a stack overflow in the tokenizer.
LONG_RUN_PATTERN = re.compile(r"(\s{2048}|\S{2048})")
ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """The layout of a turn: `start`, role, `body`, text, `end`. Each of the three markers is a special token.

    In roles and texts, the markers and the `reserved` strings of other templates are escaped with a backslash after
    their first character, and backslashes are doubled. This escaping is reversible and prevents turn injection.
    """

    start: str = "<s>"
    body: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(
            len(marker) < 2 or "\\" in marker for marker in self.markers + self.reserved
        ):
            raise ValueError(
                "A control string needs two characters or more, none of them a backslash."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.body, self.end

    def escape(self, text: str) -> str:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers + self.reserved
        )
        return re.sub("|".join([r"\\", *marker_patterns]), r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into (role, text) pairs."""
        turn_pattern = "(.*?)".join(map(re.escape, self.markers))
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(turn_pattern, formatted, re.DOTALL)
        ]


@dataclass(frozen=True)
class ChatFormat:
    """Tokenizer and loss mask settings. `ranks_file` is a byte-level BPE vocabulary for `tiktoken`, read on the driver.

    The loss covers the text of `learned_role` turns and, if `learn_end` is set, their end markers.
    """

    ranks_file: str
    word_pattern: str = WORD_PATTERN
    template: ChatTemplate = ChatTemplate()
    learned_role: str = "assistant"
    learn_end: bool = False

    def tokenizer(self) -> Encoding:
        """Build a tokenizer from the vocabulary, appending a special token for each marker."""
        entries = map(bytes.split, Path(self.ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        special_tokens = {
            marker: len(ranks) + index
            for index, marker in enumerate(self.template.markers)
        }
        return Encoding(
            "chat",
            pat_str=self.word_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, tokenizer: Encoding, turn: Turn) -> tuple[list[int], list[bool]]:
        """Return the token IDs and loss mask for a turn."""

        def tokenize(text: str) -> list[int]:
            chunks = LONG_RUN_PATTERN.split(self.template.escape(text))
            return list(chain.from_iterable(map(tokenizer.encode_ordinary, chunks)))

        start_id, body_id, end_id = map(
            tokenizer.encode_single_token, self.template.markers
        )
        role_ids, text_ids = map(tokenize, turn)
        include_in_loss = turn[0] == self.learned_role
        loss_mask = (
            [False] * (len(role_ids) + 2)
            + [include_in_loss] * len(text_ids)
            + [include_in_loss and self.learn_end]
        )
        return [start_id, *role_ids, body_id, *text_ids, end_id], loss_mask
