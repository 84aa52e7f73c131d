"""Tokenizer calls that work out each word once while it is remembered.

BPE never merges across words, so a text's ids are the ids of its words, one after the other. Real text repeats its
words, so they are looked up before the merges run again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate, chain

#: Strings and characters remembered before the older half is forgotten; about 150 MB.
REMEMBERED = 400_000
REMEMBERED_CHARS = 16_000_000

#: White space that every tokenizer's split pattern takes as such, and characters on which libraries disagree.
PLAIN_SPACE = " \t\n\r\f\v"
OTHER_SPACES = "\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
CHUNK = re.compile(f"[{PLAIN_SPACE}]*[^{PLAIN_SPACE}]+|[{PLAIN_SPACE}]+$")
#: Letters and punctuation of Chinese and Japanese, between which words always end.
IDEOGRAPHS, STOPS = "\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fff", "\u3001\u3002\u3008-\u3011\uff01\uff0c\uff1a\uff1b\uff1f"
#: Places to cut texts that hold such characters: before plain white space that follows none, and at those word ends.
CUT = re.compile(
    f"(?<=[^{PLAIN_SPACE}{OTHER_SPACES}])(?=[{PLAIN_SPACE}])"
    f"|(?<=[{IDEOGRAPHS}])(?=[{STOPS}])|(?<=[{STOPS}])(?=[{IDEOGRAPHS}])"
)
UNSPACED = re.compile(f"[{OTHER_SPACES}{STOPS}]")

#: Texts of characters up to U+00FF; there, these are the letters and numbers, lower case is one character for another,
#: and nothing composes.
LATIN = re.compile("[\x00-\x1b\x20-\x84\x86-\x9f\xa1-\xff]*")
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
#: The word patterns that tokenizer files name: byte-level BPE's own, and one that leaves out white space.
BYTE_WORDS = (
    f"{CONTRACTIONS}| ?[{LATIN_LETTERS}]+| ?[{LATIN_NUMBERS}]+| ?[^{PLAIN_SPACE}{LATIN_LETTERS}{LATIN_NUMBERS}]+"
    f"|[{PLAIN_SPACE}]+(?![^{PLAIN_SPACE}])|[{PLAIN_SPACE}]+"
)
SPACELESS = rf"{CONTRACTIONS}|[\p{{L}}]+|[\p{{N}}]|[^\s\p{{L}}\p{{N}}]+"
SPACELESS_WORDS = f"{CONTRACTIONS}|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|[^{PLAIN_SPACE}{LATIN_LETTERS}{LATIN_NUMBERS}]+"


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in a JSON file, with truncation and padding off."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Remembered:
    """What strings encode to, packed ids (little-endian unsigned 32-bit) or their number, each worked out once while it is remembered."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes | int]]):
        self.encode = encode
        self.known: dict[str, bytes | int] = {}
        self.older: dict[str, bytes | int] = {}
        self.chars = 0

    def ids(self, strings: list[str]) -> list[bytes | int]:
        """The ids of each string, or their number."""
        if len(self.known) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.older, self.known, self.chars = self.known, {}, 0
        known = self.known
        found = list(map(known.get, strings))
        places = [n for n, ids in enumerate(found) if ids is None]
        missing = {strings[n] for n in places}
        new = [string for string in missing if string not in self.older]
        known.update(zip(new, self.encode(new), strict=True))
        known.update((string, self.older[string]) for string in missing.difference(new))
        self.chars += sum(map(len, missing))
        for n in places:
            found[n] = known[strings[n]]
        return found


def joined(ids: list[bytes], sizes: Iterable[int]) -> list[bytes]:
    """The ids of consecutive groups of so many strings."""
    ends = list(accumulate(sizes))
    return [b"".join(ids[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary; visible Latin-1 characters stand for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + n) for n, byte in enumerate(hidden)}


class ChunkEncoder:
    """Ids of texts, equal to the tokenizer's own for the whole text.

    Texts of Latin characters are cut into words by the file's pattern, and words go to the BPE model alone. Other texts
    are cut into chunks, runs of white space with the characters after them, and the chunks that hold other characters go
    through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        self.added = [token["content"] for token in saved["added_tokens"]]
        steps, split = saved["normalizer"], saved["pre_tokenizer"] or {}
        first = (split.get("pretokenizers") or [split])[0]
        kinds = [step["type"] for step in (steps or {}).get("normalizers", [steps]) if step]
        self.words, self.lower = None, "Lowercase" in kinds
        if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not kinds:
            self.words = re.compile(BYTE_WORDS)
        elif first.get("pattern") == {"Regex": SPACELESS} and first["invert"] and kinds in ([], ["NFC", "Replace", "Lowercase"]):
            self.words = re.compile(SPACELESS_WORDS)
        self.known = Remembered(self._encode_strings)
        self.sizes = Remembered(lambda chunks: (len(ids) // 4 for ids in self.encode(chunks)))

    def chunks(self, text: str) -> list[str]:
        """The text in parts that the tokenizer encodes independently of each other."""
        return CUT.split(text) if not text.isascii() and UNSPACED.search(text) else CHUNK.findall(text)

    @staticmethod
    def separate(before: str, after: str) -> bool:
        """Whether no token spans the border between these two parts of a text."""
        return bool(before and after and CUT.match(before[-1] + after[0], 1))

    def _latin(self, text: str) -> bool:
        """Whether the word pattern alone splits this text as the tokenizer does."""
        return bool(self.words and LATIN.fullmatch(text)) and not any(token in text for token in self.added)

    def _strings(self, text: str) -> list[str]:
        """The text's words; where the pattern can't tell them, whole chunks."""
        if self._latin(text):
            return self.words.findall(text.lower() if self.lower else text)
        chunks = self.chunks(text)
        if len(chunks) == 1:
            return chunks
        return list(chain.from_iterable(map(self._strings, chunks)))

    def _encode_strings(self, strings: list[str]) -> Iterable[bytes]:
        others = [string for string in strings if not self._latin(string)]
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else []
        ids = {string: array("I", e.ids).tobytes() for string, e in zip(others, found, strict=True)}
        for string in strings:
            if string in ids:
                yield ids[string]
            else:
                spelled = string.encode().decode("latin-1").translate(self.letters)
                yield array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text or chunk; a null text has none."""
        strings = [self._strings(text) if text else [] for text in texts]
        return joined(self.known.ids(list(chain.from_iterable(strings))), map(len, strings))

    def count(self, chunks: list[str]) -> list[int]:
        """The number of ids of each chunk; chunks repeat almost as often as words, so their counts are remembered too."""
        return self.sizes.ids(chunks)


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder that all tasks of a worker process share."""
    return ChunkEncoder(path)
