"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Splits text into the pieces that such a vocabulary encodes one by one. It gives the same pieces as the
# usual pattern, without backtracking, so that a very long run of spaces or letters is no problem.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = 1


class Vocabulary(NamedTuple):
    """Ids of the tokens that are merged from bytes, and of added tokens, found in a text as a whole."""

    ranks: dict[bytes, int]
    added: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary (tokenizers JSON).

    Such files write each byte as one character: printable ones as themselves, the others as the
    characters from U+0100 on. Raises ValueError for added tokens that take in the spaces beside
    them or match whole words only.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    if any(token[rule] for token in vocabulary["added_tokens"] for rule in ("lstrip", "rstrip", "single_word")):
        raise ValueError("added tokens must match their own characters anywhere")
    added = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    ranks = {
        bytes(byte_of[char] for char in token): number
        for token, number in vocabulary["model"]["vocab"].items()
        if token not in added
    }
    return Vocabulary(ranks, added)


def encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    ranks, added = vocabulary
    encoding = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)
    return partial(encoding.encode, allowed_special="all")


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """Ids of the whole text and the end-of-text id, as unsigned 16-bit little-endian integers.

    A NULL text counts as empty. The vocabulary is sent to the tasks, which need no file.
    """
    if max([*vocabulary.ranks.values(), *vocabulary.added.values()], default=0) >= 1 << 16:
        raise ValueError("the vocabulary has ids that do not fit 16 bits")

    @pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(vocabulary)
        for texts in batches:
            yield texts.map(lambda text: array("H", [*encode(text or ""), END_OF_TEXT]).tobytes())

    return ids_of(text)
