"""A tokenizer of a given file, as functions over words.

White space only separates words for the tokenizers that this module takes: their pre-tokens never hold any. The ids
of a text are then the ids of its words one after the other, and a word has to be encoded once, not each time.
Ids are bytes here: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a Python worker remembers. More only saves time.
REMEMBERED = 500_000
#: Words that are encoded as one text.
_TOGETHER = 100


def tokenizer_path(name: str) -> str:
    """The file of that name in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a Python worker, which its later tasks find with the words of the earlier ones."""
    return TextEncoder(path)


def slices(batch: pa.RecordBatch, column: int, mb: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts have about ``mb`` MB, or one row if its text is longer."""
    block = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)) // (mb << 20)
    bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    return (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


class WordEncoder:
    """Encodes words, without begin or end tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word.

        Words of letters, with or without a punctuation mark behind, are encoded many at a time, which takes half as
        long: if the vocabulary marks the ends of pre-tokens, the ids can be told apart by those.
        """
        out: list[bytes | None] = [None] * len(words)
        if self.ends.any():
            marks = [1 if word.isalpha() else 2 * (word[:-1].isalpha() and word[-1] in ".,;:!?") for word in words]
            plain = [i for i, n in enumerate(marks) if n]
            chunks = [plain[k:k + _TOGETHER] for k in range(0, len(plain), _TOGETHER)]
            joined = self.tokenizer.encode_batch_fast([" ".join(words[i] for i in chunk) for chunk in chunks], add_special_tokens=False)
            for chosen, found in zip(chunks, joined):
                ids = np.array(found.ids, "<u4")
                ends, last = np.flatnonzero(self.ends[ids]) + 1, np.cumsum([marks[i] for i in chosen])
                if len(ends) == last[-1]:
                    data, at = ids.tobytes(), [0, *(4 * ends[last - 1]).tolist()]
                    for i, a, b in zip(chosen, at, at[1:]):
                        out[i] = data[a:b]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = np.array(found.ids, "<u4").tobytes()
        return out


class TextEncoder:
    """Encodes texts by their words, and remembers the ids of words."""

    def __init__(self, path: str):
        self.encoder, self.known = WordEncoder(path), {"": b""}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text ends."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct, codes = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        ids = list(map(self.known.get, distinct))
        missing = [word for word, found in zip(distinct, ids) if found is None]
        self.known.update(zip(missing, self.encoder.encode(missing)))
        if missing:
            ids = list(map(self.known.get, distinct))
        if len(self.known) > REMEMBERED:
            for word in missing:
                del self.known[word]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, each = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.cumsum(each)
        flat = np.frombuffer(b"".join(ids), "<u4")
        bounds = split.offsets.to_numpy()
        return flat[np.repeat(starts[codes] - ends + each, each) + np.arange(ends[-1] if len(ends) else 0)], np.append(0, ends)[bounds[1:] - bounds[0]]
