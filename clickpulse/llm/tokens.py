"""Token ids of whole texts, with the ids of words kept for reuse."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from string import punctuation

import numpy as np

from clickpulse.llm.documents import spaced_words

VOCABULARY = "word_bpe_49k.json"


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class _WordIds(dict):
    """The ids of words, as bytes, found when a word is first asked for."""

    def __init__(self, tokenizer, kind: str):
        super().__init__()
        self.tokenizer, self.model, self.kind = tokenizer, tokenizer.model, kind
        # What the tokenizer makes of single letters before it looks for pieces.
        self.letters = {code: "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(chr(code)))) for code in range(256) if chr(code).isalpha()}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(punctuation)
        if not stem.isalpha() or max(stem) > "\xff":
            ids = array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif len(stem) < len(text):
            ids = self[stem.encode()] + self[text[len(stem):].encode()]
        else:
            ids = array(self.kind, [token.id for token in self.model.tokenize(stem.translate(self.letters))]).tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word, as most words of a corpus occur often.

    Right for tokenizers that drop white space, never join across it, change
    plain Latin letters one by one, keep runs of letters whole, and part them from the
    punctuation that follows. When more than ``limit`` words are kept, all are forgotten.
    """

    def __init__(self, definition: str, limit: int = 700_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.limit = limit
        self.known = _WordIds(self.tokenizer, np.dtype(self.kind).char)

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in turn; none for null and empty texts."""
        for text in texts:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, spaced_words(text))), self.kind)
            if len(self.known) > self.limit:
                self.known.clear()


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return WordEncoder(definition)
