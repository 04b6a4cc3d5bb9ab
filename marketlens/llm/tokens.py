"""Token ids of whole texts by a byte-level BPE vocabulary.

The vocabulary is a rank file: the bytes of a token in base64 and its id per line.
The ids equal those of the ``tokenizers`` file of the same vocabulary.
"""

from __future__ import annotations

import base64
import os
from array import array

#: Splits a text before merging, as byte-level BPE vocabularies of this family expect.
#: Possessive repeats keep long runs of one kind of character from exhausting the stack.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Marks the end of a text. Its id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file; the folder defaults to the variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class TokenIds:
    """Encodes texts to unsigned 32-bit ids; ``END_OF_TEXT`` within a text is a single id."""

    def __init__(self, vocabulary: bytes) -> None:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        special = {END_OF_TEXT: max(ranks.values()) + 1}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> array:
        """Ids of a text; none for NULL."""
        return array("I", self._encoding.encode(text, allowed_special="all") if text else ())
