"""Find credentials in texts: by known forms, and by how random a string's characters are."""

from __future__ import annotations

from collections.abc import Callable
from math import log
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = (
    "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")

# Strings the character models judge: as long as common keys, and letters, digits, + / _ = - only.
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
SEPARATOR = "[=/_-]"
ORDINARY = r"\b(?:[A-Za-z]{12,}|[0-9]{4,})\b"  # long words and plain numbers
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    "234567" + ascii_uppercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
)
KEY_LENGTH = 32
FIRST_CHAR, CHARS = 33, 94  # printable ASCII, from "!"
SAMPLES = 50_000
RUN = 1000
MIN_RATIO = 12.0


def _found(
    text: Column,
    pattern: str,
    kind: int,
    keep: Callable[[Column], Column] | None = None,
    within: Callable[[Column], Column] | None = None,
) -> Column:
    """Array of (start, kind, end) of a pattern's matches, in code points, for those `keep` accepts.

    `within` gives the (start, end) of the spans inside a match that count instead of all of it.
    A match starts where the text between the matches before it and those matches end. Spans are
    gathered in runs of RUN matches, since adding to an array copies it: a text may have millions.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    span = "struct<start:int,kind:int,end:int>"
    none = F.array().cast(f"array<{span}>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        if within is None:
            new = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")).cast(span))
        else:
            new = F.transform(
                within(pair["hit"]), lambda s: F.struct(start + s["start"], F.lit(kind), start + s["end"]).cast(span)
            )
        good = pair["hit"].isNotNull() if keep is None else pair["hit"].isNotNull() & keep(pair["hit"])
        return F.struct(end.alias("at"), F.when(good, F.concat(done["out"], new)).otherwise(done["out"]).alias("out"))

    def run(done: Column, pairs_of_run: Column) -> Column:
        found = F.aggregate(pairs_of_run, F.struct(done["at"].alias("at"), none.alias("out")), step)
        # An array of one element, so that the run is worked out once and used twice.
        both = F.transform(
            F.array(found),
            lambda f: F.struct(f["at"].alias("at"), F.concat(done["runs"], F.array(f["out"])).alias("runs")),
        )
        return F.get(both, F.lit(0))

    def in_runs(all_pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_pairs), F.lit(RUN))
        return F.transform(firsts, lambda first: F.slice(all_pairs, first, RUN))

    runs = F.flatten(F.transform(F.array(pairs), in_runs))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("runs"))
    return F.when(text.rlike(pattern), F.flatten(F.aggregate(runs, begin, run)["runs"])).otherwise(none)


def known_forms(text: Column) -> tuple[Column, Column, Column]:
    """Spans of credentials with a known form: assigned values, access keys, long hex runs."""
    return (
        _found(text, ASSIGNED, 0, lambda hit: F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= 12),
        _found(text, ACCESS_KEY, 1),
        _found(text, HEX_RUN, 2),
    )


def random_keys(spark: SparkSession, count: int) -> DataFrame:
    """`value`: `count` random strings, the same in every run, over each of ALPHABETS in turn."""
    alphabet = F.get(F.array(*map(F.lit, ALPHABETS)), (F.col("id") % len(ALPHABETS)).cast("int"))
    chars = F.transform(
        F.sequence(F.lit(1), F.lit(KEY_LENGTH)),
        lambda i: F.substr("alphabet", (F.pmod(F.xxhash64("id", i), F.length("alphabet")) + 1).cast("int"), F.lit(1)),
    )
    return spark.range(count).withColumn("alphabet", alphabet).select(F.array_join(chars, "").alias("value"))


def labelled_strings(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Labelled samples: credentials and random keys, and the documents' long words and numbers.

    Returns `value` and `is_random`. Random are at most `samples` distinct values of known
    credentials, chosen by their hash so that every document can contribute, and `samples` random
    keys, since the known forms are mostly hexadecimal and say little about other keys. Ordinary
    are all distinct long words and plain numbers; none mixes letters and digits, so that
    credentials without a known form do not teach the model what is ordinary.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = F.concat(
        F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)),
        F.regexp_extract_all(text, F.lit(ACCESS_KEY), F.lit(0)),
        F.regexp_extract_all(text, F.lit(HEX_RUN), F.lit(0)),
    )
    known = (
        docs.select(F.explode(forms).alias("value"))
        .filter(F.col("value").rlike("^[!-~]{12,}$"))
        .distinct()
        .orderBy(F.xxhash64("value"), "value")
        .limit(samples)
    )
    ordinary = docs.select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))).alias("value")).distinct()
    return (
        known.unionAll(random_keys(docs.sparkSession, samples))
        .withColumn("is_random", F.lit(True))
        .unionAll(ordinary.withColumn("is_random", F.lit(False)))
    )


def character_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of consecutive characters: random against ordinary.

    Learns one first-order character model per label from `value` and `is_random`, each count
    raised by one half. Every entry is 0 when a label has no sample. The table has one entry per pair of printable ASCII
    characters, whatever the number of samples.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: F.struct(_code(F.substr("value", i)).alias("first"), _code(F.substr("value", i + 1)).alias("next")),
    )
    counts = {True: [0.5] * CHARS**2, False: [0.5] * CHARS**2}
    usable = labelled.filter("is_random is not null and length(value) > 1")
    seen = usable.select("is_random", F.explode(pairs).alias("pair")).select("is_random", "pair.*")
    seen = seen.filter(F.col("first").between(0, CHARS - 1) & F.col("next").between(0, CHARS - 1))
    labels = set()
    for is_random, first, then, count in seen.groupBy("is_random", "first", "next").count().collect():
        counts[is_random][first * CHARS + then] += count
        labels.add(is_random)
    if len(labels) < 2:
        return [0.0] * CHARS**2
    shares = {}
    for label, table in counts.items():
        totals = [sum(table[row * CHARS : (row + 1) * CHARS]) for row in range(CHARS)]
        shares[label] = [log(count / totals[i // CHARS]) for i, count in enumerate(table)]
    return [a - b for a, b in zip(shares[True], shares[False])]


def _code(char: Column) -> Column:
    return F.ascii(char) - FIRST_CHAR


def random_strings(text: Column, ratios: list[float], min_ratio: float = MIN_RATIO) -> Column:
    """Spans in long strings whose characters fit the random model better by `min_ratio` nats.

    The parts between separators are scored one by one, so that a name or path beside a key does not
    outweigh it. Neighbouring parts are one span while their sum grows, since keys can hold separators.
    """
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")

    def ratio(part: Column) -> Column:
        codes = F.transform(F.split(part, ""), _code)
        begin = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

        def step(done: Column, code: Column) -> Column:
            pair = F.get(table, done["last"] * CHARS + code)
            return F.struct(code.alias("last"), (done["sum"] + F.when(done["last"] < 0, 0.0).otherwise(pair)).alias("sum"))

        return F.aggregate(codes, begin, step)["sum"]

    def step(done: Column, part: Column) -> Column:
        total = done["sum"] + part["ratio"]
        end = done["at"] + part["length"]
        # A span ends at its best sum, once the parts after it use that up or lose `min_ratio` of it.
        over = (total <= 0) | (done["best"] - total >= min_ratio)
        span = F.array(F.struct(done["start"].alias("start"), done["end"].alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.when(over, 0.0).otherwise(total).alias("sum"),
            F.when(over, 0.0).otherwise(F.greatest(total, done["best"])).alias("best"),
            F.when(done["sum"] == 0, done["at"]).otherwise(done["start"]).alias("start"),
            F.when(total >= done["best"], end).otherwise(done["end"]).alias("end"),
            F.when(over & (done["best"] >= min_ratio), F.concat(done["out"], span)).otherwise(done["out"]).alias("out"),
        )

    def random_parts(hit: Column) -> Column:
        parts = F.transform(
            F.split(hit, SEPARATOR, -1), lambda part: F.struct(F.length(part).alias("length"), ratio(part).alias("ratio"))
        )
        last = F.array(F.struct(F.lit(0).alias("length"), F.lit(float("-inf")).alias("ratio")))
        begin = F.struct(
            F.lit(0).alias("at"),
            F.lit(0.0).alias("sum"),
            F.lit(0.0).alias("best"),
            F.lit(0).alias("start"),
            F.lit(0).alias("end"),
            F.array().cast("array<struct<start:int,end:int>>").alias("out"),
        )
        return F.aggregate(F.concat(parts, last), begin, step)["out"]

    return _found(text, CANDIDATE, 3, within=random_parts)


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    parts = F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def find_secrets(docs: DataFrame, labelled: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Locate credentials in every text; no text is cut and no row leaves its task.

    Takes `doc_id` and `text`; other columns are ignored. `labelled` (`value`, `is_random`) trains
    the character models. Returns one row per input row: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the spans with a known form), spans (all, `kind:start:end` by start, in code
    points, end exclusive), n_random. A NULL text counts as empty and has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assign, access, hex_run = known_forms(text)
    found = docs.select(
        "doc_id",
        assign.alias("assign"),
        access.alias("access"),
        hex_run.alias("hex_run"),
        random_strings(text, character_ratios(labelled), min_ratio).alias("random"),
    )
    base = F.concat("assign", "access", "hex_run")
    return found.select(
        "doc_id",
        F.size("assign").cast("long").alias("n_assign"),
        F.size("access").cast("long").alias("n_access"),
        F.size("hex_run").cast("long").alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.concat(base, "random")).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )
