"""Identify the language of texts by which language's samples compress them best."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
SAMPLE_BYTES = 96 * 1024
SAMPLE_TEXTS = 400
PIECE = 8 * 1024
LEVEL = 6
MIN_MARGIN = 0.01

# ASCII characters other than letters say little about a language: all count as a space.
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())


def language_samples(
    labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES, sample_texts: int = SAMPLE_TEXTS
) -> dict[str, bytes]:
    """Sample text for every language in `labelled` (`text`, `lang`), at most `sample_bytes` each.

    Texts are drawn in the order of their hash, at most `sample_texts` distinct ones a language, and
    each adds at most its equal share of the bytes, so that one long text does not fill a sample.
    The piece that a text adds comes from anywhere in its letters. Rows with a NULL text or language,
    or without a letter, teach nothing.
    """
    share = sample_bytes * 4 // sample_texts
    first = Window.partitionBy("lang").orderBy("drawn")
    usable = labelled.filter("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", "text", F.xxhash64("text").alias("drawn")
    )
    # Copies are dropped by their hash alone, so that only the texts that are drawn are moved.
    places = (
        usable.select("lang", "drawn")
        .distinct()
        .withColumn("nth", F.row_number().over(first))
        .filter(F.col("nth") <= sample_texts)
    )
    letters = F.trim(F.regexp_replace("text", "[^\\p{L}\\p{M}]+", " "))
    start = F.pmod("drawn", F.greatest(F.lit(1), F.length(letters) - share + 1)).cast("int") + 1
    piece = F.substring(letters, start, F.lit(share)).alias("text")
    drawn = usable.join(F.broadcast(places), ["lang", "drawn"]).select("lang", "nth", piece).distinct()
    samples: dict[str, bytes] = {}
    for lang, text in drawn.orderBy("lang", "nth").select("lang", "text").collect():
        samples[lang] = (samples.get(lang, b"") + b" " + _plain(text))[:sample_bytes]
    return samples


@lru_cache(maxsize=4)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, sample in samples:
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=words, **options)))
    return made


def identify(text: str | None, samples: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """Best language of one text, how likely its lead makes it (0 to 1), and the relative margin.

    The whole text is compressed piece by piece with every language's sample as the dictionary;
    the language with the fewest bytes in total wins, the first in order on a tie. A text that is
    NULL or has no letter is `und` with a likelihood and margin of 0.
    """
    if not samples or text is None or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    plain = _plain(text)
    pieces = [plain[at : at + PIECE] for at in range(0, len(plain), PIECE)]
    sizes = sorted(
        (sum(len(compressor.compress(piece)) for piece in pieces), lang)
        for lang, compressor in _compressors(samples)
    )
    best = sizes[0][0]
    likelihood = 1 / sum(2.0 ** max(best - size, -60) for size, _ in sizes)
    margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], likelihood, margin


def predicted_language(text: Column, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Struct column of the text's language: lang, score (0 to 1) and accepted.

    `accepted` is false when the best language leads the next by less than `min_margin` of its
    bytes, and for `und`; callers that want no guesses keep accepted rows only.
    """
    known = tuple(sorted(samples.items()))

    @pandas_udf("lang string, score double, accepted boolean")
    def language_of(texts: pd.Series) -> pd.DataFrame:
        rows = [identify(text, known) for text in texts]
        found = pd.DataFrame(rows, columns=["lang", "score", "margin"]).astype({"score": "float64", "margin": "float64"})
        found["accepted"] = (found["lang"] != UNKNOWN) & (found["margin"] >= min_margin)
        return found.drop(columns="margin")

    return language_of(text)
