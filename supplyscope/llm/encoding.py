"""Fast exact token ids for whole texts, from a tokenizer file of the tokenizers library.

Texts are merged by tiktoken, which is several times as fast as the tokenizers
library. Both supported kinds of byte-pair vocabularies never merge across a
space, so only the space-separated chunks that the two might treat differently
go through the latter.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable

import regex
import tiktoken
from tokenizers import Tokenizer

#: The environment variable that names the folder of tokenizer files.
FOLDER = "TOKENIZER_DIR"
#: Chunks remembered by a task at a time.
REMEMBERED = 1_000_000
_UNEVEN = re.compile(r"\s | \s")
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: tiktoken fails on runs of about a million white-space characters.
_LONG_GAP = re.compile(r"\s{100000}")
#: How byte-level vocabularies of this family split a text, as their library does by default.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, for sending to tasks."""
    with open(os.path.join(folder or os.environ[FOLDER], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others are numbered from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ranks(settings: dict) -> dict[bytes, int]:
    """A byte-level vocabulary as merge ranks; its ids are in the order of its merges.

    A space takes the place of the mark for the end of a word, if there is one.
    """
    letters, mark = byte_letters(), settings["model"].get("end_of_word_suffix") or None
    ranks = {}
    for token, i in settings["model"]["vocab"].items():
        ends = mark is not None and token.endswith(mark)
        ranks[bytes(letters[c] for c in (token.removesuffix(mark) if ends else token)) + b" " * ends] = i
    return ranks


class Remembered(dict):
    """A dictionary that works out what it lacks, and starts afresh when it gets too large."""

    def __init__(self, work_out: Callable[[str], bytes]) -> None:
        self.work_out = work_out

    def __missing__(self, chunk: str) -> bytes:
        value = self[chunk] = self.work_out(chunk)
        return value

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


def has_long_gap(text: str) -> bool:
    """Whether a text has too much white space in one place for tiktoken."""
    return len(text) >= 100_000 and _LONG_GAP.search(text) is not None


def chunks(text: str) -> list[str]:
    """Split at single spaces between other characters; no token crosses these places."""
    return _BETWEEN.split(text) if _UNEVEN.search(text) else text.split(" ")


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    They equal what the tokenizers library gives with add_special_tokens=False.
    For vocabularies that mark the end of a word, a space after it is the mark.
    """

    def __init__(self, content: str) -> None:
        settings = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.special = [t["content"] for t in settings["added_tokens"]]
        self.pieces = None
        pattern = BYTE_LEVEL_PIECES
        if settings["model"].get("end_of_word_suffix"):
            self.pieces = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
            pattern = "[^ ]+ "
        self.merges = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=byte_ranks(settings), special_tokens={})._core_bpe

    def _plain(self, text: str) -> bool:
        """Whether both libraries split and normalise the text alike."""
        return text.replace("\n", "").isprintable() and not any(s in text for s in self.special) and not has_long_gap(text)

    def _ids(self, text: str) -> list[int]:
        if self.pieces:
            # In lower case only a final sigma depends on its place, here it must not.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            text = " ".join([w if w.isalpha() else " ".join(self.pieces.findall(w)) for w in text.split()]) + " "
        return self.merges.encode_ordinary(text)

    def _mixed_ids(self, text: str) -> Iterable[int]:
        """Ids of a text of which some chunks need the tokenizers library."""
        first, *rest = chunks(text)
        for chunk in (first, *(" " + c for c in rest)):
            yield from self._ids(chunk) if self._plain(chunk) else self.library.encode(chunk, add_special_tokens=False).ids

    def encode(self, texts: Iterable[str]) -> Iterable[bytes]:
        for text in texts:
            yield array("I", self._ids(text) if self._plain(text) else self._mixed_ids(text)).tobytes()


@functools.lru_cache(maxsize=2)
def worker_encoder(content: str) -> Encoder:
    """The encoder of a Python worker, which runs many tasks."""
    return Encoder(content)
