"""Exact token ids and token counts of whole texts at the cost of their distinct words.

Tokenizers never merge across the start of a white-space run, so a text can be
cut there and each piece encoded by itself.  Pieces repeat, so those of many texts are
reduced to distinct ones first, and their encoding is kept in the worker.  The tokenizer library encodes every piece it has not seen,
many in one call; texts that it could read differently are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import filterfalse

# White space as Unicode defines it.  Python's own class also has U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
# Letters that stay letters in lower case and composed form.  A word of them also ends before ASCII punctuation.
LETTERS, PUNCTUATION = "A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ一-鿼", r"!-/:-@\[-`{-~"
WORD = re.compile(f"[{SPACE}]*[{LETTERS}]+")
AFTER_LETTERS = f"([{LETTERS}])([{PUNCTUATION}])"
# Stands between words that are encoded in one text, so many of them.
BETWEEN, JOINED_WORDS = "\0", 1000
# Marks where texts are cut: before a space or a line break, unless more white space comes before, and after letters.
MARK, MARK_IN_SPACE = "\1", f"([{SPACE}])\1"
# Most pieces a worker remembers at a time (about 100 MB).
MEMORY = 400_000
# Characters taken from the input at a time, so one call never holds a whole batch's pieces.
STEP_CHARS = 2_000_000


def steps(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in order, in lists balanced by length; null is read as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= STEP_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


class _Memory:
    """Remembered results for pieces; subclasses work out those of pieces not seen before."""

    def __init__(self) -> None:
        self.known: dict = {}

    def learn(self, texts: list[list[str]]) -> None:
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > MEMORY:
            self.known = {}
            new = set().union(*texts)
        pieces = list(new)
        self.known.update(zip(pieces, self.encode_pieces(pieces)))


class IdEncoder:
    """Ids of a ``tokenizers`` file as little-endian bytes, without added special tokens.

    Pieces are remembered in two generations: when the younger one is full, it
    becomes the older, and only pieces that come up again are taken over from there.
    """

    def __init__(self, path: str, width: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import json

        import numpy as np
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype = Tokenizer.from_file(path), np.dtype(f"<u{width}")
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = json.dumps(spec["pre_tokenizer"])
        if '"ByteLevel"' not in splitter or '"add_prefix_space": true' in splitter:
            raise ValueError("only byte-level tokenizers without a prefix space can be cut at white space")
        # Where runs of letters are tokens of their own, words can also be cut from punctuation.
        self.ends_letters = '"use_regex": true' in splitter or "p{L}" in splitter
        special = [re.escape(x["content"]) for x in spec["added_tokens"]]
        # Added tokens may hold or swallow white space.
        self.whole = re.compile("|".join(special) or r"(?!)")
        # Words can be encoded in one text if a character between them always stays one id.
        between, one, two, three = self._bytes([BETWEEN, f"ab{BETWEEN}ab{BETWEEN} ab{BETWEEN}", "ab", " ab"])
        self.between = between if self.ends_letters and len(between) == width and one == between.join([two, two, three, b""]) else None

    def _bytes(self, texts: list[str]) -> list[bytes]:
        import numpy as np

        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        import numpy as np

        words = list(filter(WORD.fullmatch, pieces)) if self.between else []
        for i in range(0, len(words), JOINED_WORDS):
            some = words[i : i + JOINED_WORDS]
            ids = self._bytes([BETWEEN.join([*some, ""])])[0]
            ends = np.flatnonzero(np.frombuffer(ids, self.dtype) == np.frombuffer(self.between, self.dtype)) * self.dtype.itemsize
            starts = np.append(0, ends[:-1] + self.dtype.itemsize)
            yield from zip(some, map(ids.__getitem__, map(slice, starts.tolist(), ends.tolist())))
        others = list(filterfalse(WORD.fullmatch, pieces)) if self.between else pieces
        yield from zip(others, self._bytes(others))

    def _learn(self, pieces: list[str]) -> None:
        new = list(filterfalse(self.young.__contains__, pieces))
        if len(self.young) + len(new) > MEMORY:
            self.young, self.old, new = {}, self.young, pieces
        again = list(filter(self.old.__contains__, new))
        self.young.update(zip(again, map(self.old.__getitem__, again)))
        self.young.update(self._encode_pieces(list(filterfalse(self.young.__contains__, new))))

    def _join_pieces(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without marks or special tokens: each distinct piece is looked up once for all of them."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        marked = pa.array(texts, pa.large_string())
        for space in " \n":
            marked = pc.replace_substring(marked, space, MARK + space)
        if self.ends_letters:
            marked = pc.replace_substring_regex(marked, AFTER_LETTERS, rf"\1{MARK}\2")
        pieces = pc.split_pattern(pc.replace_substring_regex(marked, MARK_IN_SPACE, r"\1"), MARK)
        places = pieces.values.dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = pa.array(list(map(self.young.__getitem__, distinct)), pa.large_binary()).take(places.indices)
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, "<i8")[pieces.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[low:high]) for low, high in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        import pyarrow as pa

        # Arrow keeps freed memory for itself, also that of a worker's earlier tasks.
        pa.default_memory_pool().release_unused()
        whole = [MARK in t or self.whole.search(t) is not None for t in texts]
        joined = iter(self._join_pieces([t for t, w in zip(texts, whole) if not w]))
        return [self._bytes([t])[0] if w else next(joined) for t, w in zip(texts, whole)]


class PieceCounter(_Memory):
    """Token counts of a ``sentencepiece`` model or a ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        super().__init__()
        if path.endswith(".json"):
            ids = IdEncoder(path, 4)
            self.count = lambda texts: [len(x) // 4 for x in ids.encode(texts)]
            return
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # The model marks a space with U+2581.  A text can be cut before a single
        # space if no piece runs on over one, and if spaces are kept and not normalised.
        inner = any(re.search("[^▁]▁", p) for p in pieces)
        kept = len(self.model.encode("a  b")) == len(self.model.encode("a b")) + 1
        self.cuts = not inner and kept and self.model.encode("a b") == self.model.encode("a") + self.model.encode("b")

    def encode_pieces(self, pieces: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(pieces, num_threads=1)]

    def count(self, texts: list[str]) -> list[int]:
        if not self.cuts:
            return self.encode_pieces(texts)
        # The model puts a space before every text, which stands for the one cut away.
        # Runs of spaces stay with the word before them.
        cut = [re.split(r"(?<=[^ ]) (?=[^ ])", t) if "  " in t else t.split(" ") for t in texts]
        cut = [c if c[0] and c[-1] and "▁" not in t else [t] for t, c in zip(texts, cut)]
        self.learn(cut)
        of = self.known.__getitem__
        return [sum(map(of, c)) for c in cut]


_LOADED: dict = {}


def loaded(kind: type, *args):
    """The worker's own encoder for these arguments, kept between tasks."""
    if (kind, args) not in _LOADED:
        _LOADED[kind, args] = kind(*args)
    return _LOADED[kind, args]
