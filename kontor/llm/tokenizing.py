"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class ByteTokenizer:
    """Encodes texts with a byte-level BPE file, each distinct word once.

    Such a tokenizer never joins a space with what stands before it, unless that is white space too.  So a text can
    be cut before its spaces, and the pieces' ids put together again; most words repeat, and looking them up costs a
    fraction of encoding them.  Texts in which a space stands between other white space, or that hold the name of a special
    token, are encoded whole.
    """

    MAX_WORDS = 400_000
    WORDS_AT_ONCE = 2_000
    SPACE_BETWEEN_SPACES = re.compile(r"\s \s")
    MARKS = (".", ",")  # never part of a token with letters

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # a space
        self.marks = {m: ids.tobytes() for m, ids in zip(self.MARKS, self._whole(list(self.MARKS)))}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}  # gives back words that are still in use

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        marked = [w for w in words if w[-1:] in self.marks and w[-2:-1].isalpha()]
        stems = [w[:-1] for w in marked if w[:-1] not in self.known]
        plain = list(dict.fromkeys(stems + list(set(words).difference(marked))))
        groups = [plain[i: i + self.WORDS_AT_ONCE] for i in range(0, len(plain), self.WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._whole(["".join(" " + w for w in group) for group in groups])):
            edges = [*np.flatnonzero(self.starts_word[ids]).tolist(), len(ids)]
            if len(edges) != len(group) + 1:
                raise ValueError("the tokenizer does not start a token at each space")
            data = ids.tobytes()
            self.known.update((w, data[4 * a: 4 * b]) for w, a, b in zip(group, edges, edges[1:]))
        self.known.update((w, self.known[w[:-1]] + self.marks[w[-1]]) for w in marked)

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers; null counts as empty."""
        if not text:
            return np.empty(0, dtype="<u4")
        if self.SPACE_BETWEEN_SPACES.search(text) or any(name in text for name in self.special):
            return self._whole([text])[0]
        first, *words = text.split(" ")
        if len(self.known) > self.MAX_WORDS:
            self.known, self.earlier = {}, self.known
        new = []
        for word in set(words).difference(self.known):
            ids = self.earlier.get(word)
            if ids is None:
                new.append(word)
            else:
                self.known[word] = ids
        if new:
            self._learn(new)
        start = self._whole([first])[0].tobytes() if first else b""
        return np.frombuffer(start + b"".join(map(self.known.__getitem__, words)), dtype="<u4")


def shared_tokenizer(tokenizer_json: str) -> ByteTokenizer:
    """One tokenizer for each Python worker, which then knows the words of the tasks that it ran before."""
    import tokenizers

    kept = tokenizers.__dict__.setdefault("_shared_by_worker", {})  # a module outlives a task
    if tokenizer_json not in kept:
        kept.clear()
        kept[tokenizer_json] = ByteTokenizer(tokenizer_json)
    return kept[tokenizer_json]
