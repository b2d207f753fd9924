"""Token ids of whole texts by a public tokenizer file.

Byte-level and word-end BPE never merge across the start of white space, so a
text's ids are those of its words in turn. Natural text repeats its words; each
is encoded once per worker and then looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

#: A word with the white space before it, or white space at the end of a text.
WORDS = re.compile(r"\s*\S+|\s+")
#: Where a letter meets punctuation, tokens end too.
PUNCTUATION = re.compile(r"(?<=[^\W\d_])(?=[!\"),.:;?|])")
#: Characters that are white space to Python's patterns or the tokenizers', but not to both.
DISPUTED = re.compile("[\x1c-\x1f᠎]")


#: Bytes that a remembered word takes beside its letters.
ENTRY = 200


class TokenEncoder:
    """Encodes texts with the tokenizer described by ``definition`` (its JSON text)."""

    def __init__(self, definition: str, remembered: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Some tokenizers drop white space; their words are the same whatever stands before them.
        blank, none = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in (" a \n a ", "a a"))
        self.split = str.split if blank == none else WORDS.findall
        self.remembered, self.held = remembered, 0
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [[t] if DISPUTED.search(t) else self.split(t) for t in texts]
        if self.held > self.remembered:
            self.known.clear()
            self.held = 0
        before = len(self.known)
        parts = {w: PUNCTUATION.split(w, 1) for w in set(chain.from_iterable(words)).difference(self.known)}
        new = list(set(chain.from_iterable(parts.values())).difference(self.known))
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, [array("I", e.ids).tobytes() for e in found]))
        for word, of in parts.items():
            self.known[word] = b"".join(map(self.known.__getitem__, of))
            self.held += len(word)
        self.held += ENTRY * (len(self.known) - before)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def encoder(definition: str, remembered: int = 160 << 20) -> TokenEncoder:
    """One encoder per worker and tokenizer, so words stay known from task to task.

    It forgets all words once they take more than about ``remembered`` bytes.
    """
    return TokenEncoder(definition, remembered)
