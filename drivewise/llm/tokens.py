"""Token ids of whole texts inside Arrow tasks, worked out once per word."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from drivewise.llm.words import WordTable

#: How tokenizers with word ends cut a word before they merge its bytes.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Ship a tokenizer file of the driver, a few MB, to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}


def word_encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder of words' parts, each closed by a line feed, which stands for the end of a word.

    Words hold no white space, so the line feed is free for this.
    """
    alphabet, ranks = byte_alphabet(), {}
    for token, i in json.loads(vocabulary)["model"]["vocab"].items():
        closed = token.endswith(WORD_END) and token != WORD_END
        ranks[bytes(map(alphabet.__getitem__, token.removesuffix(WORD_END) if closed else token)) + b"\n" * closed] = i
    return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})


def lowered(word: str) -> str:
    """Lower case letter by letter: a sigma doesn't depend on its place."""
    return word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))


@lru_cache(maxsize=2)
def id_bytes(vocabulary: str, plain: bool = False, width: int = 4) -> WordTable:
    """A table of each word's ids as little-endian integers of `width` bytes.

    Only for tokenizers that lower case, drop white space and mark the ends of
    words: there, the ids of a text are those of its words in order.  `plain`
    reads the names of special tokens as ordinary text.  The table lives as
    long as the Python worker, so later tasks find most words in it.
    """
    tokenizer, encoder = Tokenizer.from_str(vocabulary), word_encoder(vocabulary)
    special = [] if plain else [x.content.encode() for x in tokenizer.get_added_tokens_decoder().values()]

    def make(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if any(x in word for x in special):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        else:
            small = lowered(text)
            ids = encoder.encode_ordinary(small + "\n" if small.isalpha() else "".join([x + "\n" for x in PARTS.findall(small)]))
        return np.array(ids, f"<u{width}").tobytes()

    return WordTable(make, limit=800_000)
