"""Token ids of texts, from the files of byte-level BPE vocabularies.

A long text is encoded in parts.  It is only cut where the split pattern ends a
match whatever surrounds the place, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import tiktoken

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that the split pattern counts as white space, besides ASCII ones.
WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE = r"\t-\r " + "".join(map(chr, WIDE_SPACES))

#: Characters of a long text that are encoded at once, at least.
PART_CHARS = 100_000

#: White space from this length on is encoded apart, as the search for its end overflows in longer runs.
LONG_RUN = 10_000

#: A match never goes on from other characters into white space, and none before looks past this place.
SAFE_CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")

#: White space in front of other text leaves its last character to what follows.
LONG_WHITE = re.compile(rf"[{WHITE}]{{{LONG_RUN},}}(?=[{WHITE}][^{WHITE}]|\Z)")


def text_parts(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that can be encoded on their own, and whether a part is one long run of white space."""
    begin = 0
    runs = [found.span() for found in LONG_WHITE.finditer(text)] if len(text) > LONG_RUN else []
    for run_begin, run_end in [*runs, (len(text), len(text))]:
        while run_begin - begin > PART_CHARS and (cut := SAFE_CUT.search(text, begin + PART_CHARS, run_begin)):
            yield text[begin : cut.start()], False
            begin = cut.start()
        if begin < run_begin:
            yield text[begin:run_begin], False
        if run_begin < run_end:
            yield text[run_begin:run_end], True
        begin = run_end


class BytePairs:
    """Encoder and decoder for one vocabulary; ``special`` tokens are found in texts before anything else."""

    def __init__(self, name: str, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.special = special or {}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if special else None
        self.split = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.whole = tiktoken.Encoding(f"{name} unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, each match of the split pattern merged on its own."""
        found: list[np.ndarray] = []
        for segment in self.marks.split(text) if self.marks else [text]:
            if segment in self.special:
                found.append(np.array([self.special[segment]], np.uint32))
                continue
            for part, unsplit in text_parts(segment):
                found.append((self.whole if unsplit else self.split).encode_to_numpy(part, disallowed_special=()))
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for; they needn't be whole characters."""
        return self.split.decode_bytes(ids)


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabulary files write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@cache
def text_encoder(path: str) -> BytePairs:
    """The encoder for a ``tokenizers`` JSON file, made once in each Python worker.

    It gives the ids of that library with ``add_special_tokens=False``, several
    times faster.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    letters = byte_letters()
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {
        bytes(letters[letter] for letter in token): rank
        for token, rank in described["model"]["vocab"].items()
        if token not in special
    }
    return BytePairs(path, ranks, special)


@cache
def rank_encoder(path: str) -> BytePairs:
    """The encoder for a file of ranks (a base64 token and its rank a line), made once in each Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    return BytePairs(path, ranks)
