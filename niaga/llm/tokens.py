"""Token ids of texts by a public tokenizer file, with repeated words encoded once.

BPE tokenizers that split at white space first give a word the same ids wherever
it stands. The encoder therefore cuts many texts at once into words, finds the
different ones, lets the tokenizer encode those it has not met and puts the stored
bytes in their places. Once the store is full, new words are forgotten after use,
so memory stays bounded on any text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

# Unicode white space, as the tokenizers' own patterns understand it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Letters of the Latin script, without the dotted capital I, which is two characters in lower case.
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u02af"
PLAIN = re.compile(f" ?[{LETTERS}]+")
#: Whether a tokenizer keeps white space, where a space belongs to the word after it, or drops it.
WITH_SPACE, WITHOUT_SPACE = True, False

# Kind of each character: 1 Latin letter, 2 other ASCII character, 3 white space, 0 all others.
KINDS = np.zeros(0x110000, np.uint8)
for _kind, _set in enumerate((f"[{LETTERS}]", f"[^{LETTERS}{SPACE}\x80-\U0010ffff]", f"[{SPACE}]"), 1):
    KINDS[[m.start() for m in re.finditer(_set, "".join(map(chr, range(0x3001))))]] = _kind
# Whether a word ends between two characters, by 4 * kind of the first + kind of the second: before white space, and
# between a Latin letter and ASCII punctuation or digits, as a word without them is met again far more often. No
# tokenizer joins anything across these places, and no accent does.
ENDS = np.isin(np.arange(16), [4 * 0 + 3, 4 * 1 + 3, 4 * 2 + 3, 4 * 1 + 2])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the number of words up to the end of each text."""
    joined = "".join(texts)
    kinds = KINDS[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
    first = np.zeros(len(kinds) + 1, bool)  # characters that begin a word, and the end of the last text
    first[1:-1] = ENDS[4 * kinds[:-1] + kinds[1:]]
    ends = np.cumsum([len(t) for t in texts])
    first[0] = first[ends] = True
    first = np.flatnonzero(first)
    data = np.frombuffer(joined.encode(), np.uint8)
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # bytes that begin a character
    words = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(starts[first]), pa.py_buffer(data))
    return words, np.searchsorted(first, ends)


class TextEncoder:
    """Encodes texts to token ids as little-endian unsigned integers of ``width`` bytes.

    The tokenizer must be a byte-level BPE. Words of Latin letters alone need none of its
    normalising and splitting, so its model encodes them directly; ``spaces`` says whether
    the tokenizer keeps white space, ``lower`` that it ignores case. With ``controls``,
    a control string in a text becomes its single id, as in a plain call of the tokenizer;
    without, it is ordinary text.
    """

    def __init__(self, path: str, spaces: bool, width: int = 4, lower: bool = False, keep: int = 1_000_000, controls: bool = True) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # controls are cut out of the text before
        self.spaces, self.dtype, self.lower, self.keep = spaces, f"<u{width}", lower, keep
        found = self.tokenizer.get_added_tokens_decoder().items() if controls else ()
        self.controls = {t.content: np.array([i], self.dtype).tobytes() for i, t in found}
        self.cuts = re.compile(f"({'|'.join(map(re.escape, self.controls))})")
        self.model = self.tokenizer.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)  # the model's letters for bytes
        self.line_end = self.bytes.pre_tokenize_str("\n")[0][0]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that are not stored; stores them if there is room."""
        plain = [w for w in words if PLAIN.fullmatch(w)]
        other = list(set(words).difference(plain))
        lines = "\n".join(plain if self.spaces else [w.lstrip(" ") for w in plain])
        lines = "".join(part for part, _ in self.bytes.pre_tokenize_str(lines.lower() if self.lower else lines))
        new = {w: np.array([t.id for t in self.model.tokenize(line)], self.dtype).tobytes()
               for w, line in zip(plain, lines.split(self.line_end))}
        for w, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            new[w] = np.array(found.ids, self.dtype).tobytes()
        if len(self.known) < self.keep:  # later the commonest words are known
            self.known.update(new)
        return new

    def _parts(self, text: str) -> list[str]:
        """The text cut at its controls, which are every second part."""
        return self.cuts.split(text) if any(c in text for c in self.controls) else [text]

    def _prepared(self, text: str) -> str:
        """The text with fewer different words that get the same ids."""
        if not self.spaces:
            text = text.replace("\n", " ")
        if self.lower and "\u0130" not in text and "\u03a3" not in text:  # their lower case depends on the tokenizer
            lower = text.lower()
            if is_normalized("NFC", lower):  # else an accent may join the small letter, but not the capital one
                return lower
        return text

    def encode(self, texts: Iterable[str | None], group_chars: int = 1_000_000) -> Iterator[bytes]:
        """The ids of each text in turn; null counts as empty."""
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            text = text or ""
            chars += len(text)
            group.append(self._parts(text))
            if chars >= group_chars:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        encoded = self._encode_parts([self._prepared(p) for parts in group for p in parts[::2]])
        for parts in group:
            ids = next(encoded)
            for control in parts[1::2]:
                ids += self.controls[control] + next(encoded)
            yield ids

    def _encode_parts(self, texts: list[str]) -> Iterator[bytes]:
        if not any(texts):
            yield from [b""] * len(texts)
            return
        words, ends = split_words(texts)
        words = words.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, different))
        new = self._learn([w for w, i in zip(different, ids) if i is None])
        ids = pa.array([new[w] if i is None else i for w, i in zip(different, ids)], pa.large_binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        offsets, data, start = np.frombuffer(offsets, np.int64), memoryview(data), 0
        for end in offsets[ends].tolist():
            yield bytes(data[start:end])
            start = end


_encoders: dict[tuple, TextEncoder] = {}


def text_encoder(path: str, spaces: bool, width: int = 4, lower: bool = False, keep: int = 1_000_000,
                 controls: bool = True) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file; workers keep it between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
    key = (path, spaces, width, lower, keep, controls)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(path, spaces, width, lower, keep, controls)
    return _encoders[key]
